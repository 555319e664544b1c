"""Column lists, code tables and declared widths shared by the whole library."""

from __future__ import annotations

# The twelve text columns of a raw monthly extract, in file order.
RAW_COLUMNS = [
    "year_month",
    "facility_raw",
    "complexity",
    "group_code",
    "group_name",
    "subgroup_code",
    "procedure_code",
    "procedure_name",
    "quantity_raw",
    "care_type_code",
    "care_type_label",
    "org_form_code",
]

# Columns the load strips of surrounding whitespace. The three code columns
# (group_code, subgroup_code, procedure_code) are deliberately left as landed.
TRIMMED_COLUMNS = [
    "complexity",
    "group_name",
    "procedure_name",
    "care_type_code",
    "org_form_code",
]

AMBULATORY = "Ambulatorial"
EMERGENCY = "Emergencia"
CATEGORIES = (AMBULATORY, EMERGENCY)

# Care-type seed: code, name and category, in id order (ids 1..7).
# Only elective care ("01") counts as planned (ambulatory) care; every other
# code, including "no information" (99), counts as an emergency.
CARE_TYPE_SEED = [
    ("01", "Eletivo", "Ambulatorial"),
    ("02", "Urgência", "Emergencia"),
    ("03", "Acidente no local trabalho ou a serviço da empresa", "Emergencia"),
    ("04", "Acidente no trajeto para o trabalho", "Emergencia"),
    ("05", "Outros tipo de acidente de trânsito", "Emergencia"),
    ("06", "Outros tipos lesões/envenenamentos por agentes químicos/físicos", "Emergencia"),
    ("99", "Informação inexistente  (bpa-c)", "Emergencia"),
]
CARE_TYPE_CODES = [code for code, _, _ in CARE_TYPE_SEED]

# Declared maximum widths of the stored text columns, per stored table.
WIDTHS = {
    "stored_facilities": {"facility_code": 7, "facility_name": 200},
    "stored_procedures": {
        "procedure_code": 10,
        "procedure_name": 250,
        "group_code": 2,
        "group_name": 150,
        "subgroup_code": 4,
    },
    "stored_care_types": {"care_type_code": 2, "care_type_name": 100, "category": 20},
    "stored_visits": {"complexity": 30, "org_form_code": 10},
}

FACILITY_NAME_WIDTH = WIDTHS["stored_facilities"]["facility_name"]
PROCEDURE_NAME_WIDTH = WIDTHS["stored_procedures"]["procedure_name"]
COMPLEXITY_WIDTH = WIDTHS["stored_visits"]["complexity"]
ORG_FORM_WIDTH = WIDTHS["stored_visits"]["org_form_code"]

# Id column of each stored table.
ID_COLUMNS = {
    "stored_facilities": "facility_id",
    "stored_procedures": "procedure_id",
    "stored_care_types": "care_type_id",
    "stored_visits": "visit_id",
}

STAR_TABLES = ["stored_facilities", "stored_procedures", "stored_care_types", "stored_visits"]

# Column order of the loaded visit view produced by every load.
LOADED_VISIT_COLUMNS = [
    "visit_id",
    "period",
    "facility_code",
    "facility_name",
    "procedure_code",
    "procedure_name",
    "specialty",
    "complexity",
    "org_form_code",
    "care_type_code",
    "category",
    "quantity",
    "file_name",
    "line_no",
]

FACT_COLUMNS = [
    "visit_id",
    "period",
    "facility_id",
    "procedure_id",
    "care_type_id",
    "complexity",
    "org_form_code",
    "quantity",
]
