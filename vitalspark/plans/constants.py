"""Clinical constants of the hyperoxia study preset.

These values must match the study protocol exactly; the operators take them
as arguments and hold no clinical constant of their own.
"""

from __future__ import annotations

# Blood-gas item ids 50800 to 50828 and their panel column names (50817 is
# ignored). 50800 specimen and 50807 comments are text; the rest numeric.
GAS_ITEM_RANGE = (50800, 50828)
GAS_TEXT_ITEMS = {50800: "specimen", 50807: "comments"}
GAS_NUMERIC_ITEMS = {
    50801: "aa_gradient", 50802: "base_excess", 50803: "hco3", 50804: "total_co2",
    50805: "carboxy_hb", 50806: "chloride", 50808: "calcium", 50809: "glucose",
    50810: "hematocrit", 50811: "hb", 50812: "intubated", 50813: "lactate",
    50814: "met_hb", 50815: "o2_flow", 50816: "fio2", 50818: "pco2", 50819: "peep",
    50820: "ph", 50821: "po2", 50822: "potassium", 50823: "required_o2",
    50824: "sodium", 50825: "temperature", 50826: "tidal_volume",
    50827: "ventilation_rate", 50828: "ventilator",
}
# Panel columns in output order.
PANEL_COLUMNS = [
    "specimen", "aa_gradient", "base_excess", "hco3", "total_co2", "carboxy_hb", "chloride",
    "comments", "calcium", "glucose", "hematocrit", "hb", "intubated", "lactate", "met_hb",
    "o2_flow", "fio2", "pco2", "peep", "ph", "po2", "potassium", "required_o2", "sodium",
    "temperature", "tidal_volume", "ventilation_rate", "ventilator",
]
# An arterial sample has this exact specimen text (case and spaces matter).
ARTERIAL_SPECIMEN = "ART"

# Laboratory items behind each first-day extreme, in stored order.
FIRST_DAY_LAB_ITEMS = {
    "albumin_min": [50862], "bicarbonate_min": [50882], "bilirubin_max": [50885],
    "creatinine_max": [50912], "chloride_max": [50806, 50902], "hematocrit_min": [50810, 51221],
    "hemoglobin_min": [50811, 51222], "platelet_min": [51265], "potassium_max": [50822, 50971],
    "ptt_min": [51275], "sodium_max": [50824, 50983],
}

# Prescription orders that count for infection timing.
ORDER_TYPES = ["MAIN", "ADDITIVE"]
ORDER_ROUTES = ["IV", "PO", "IV DRIP", "PO/NG", "SC", "IM", "ORAL", "IV BOLUS"]

# The 58 lower-case anti-infective substrings, in protocol order.
ANTI_INFECTIVE_TERMS = [
    "ampicillin", "amoxicillin", "amikacin", "augmentin", "azithromycin", "aztreonam",
    "bactrim", "cefazolin", "cefepime", "cefixime", "cefotaxime", "cefotetan", "cefoxitin",
    "cefpodoxime", "ceftazidime", "ceftriaxone", "cefuroxime", "cephalexin",
    "clarithromycin", "clindamycin", "colistin", "dapsone", "daptomycin", "doxycycline",
    "ertapenem", "erythromycin", "ethambutol", "fosfomycin", "gatifloxacin", "gentamicin",
    "imipenem", "isoniazid", "linezolid", "meropenem", "metronidazole", "minocycline",
    "nafcillin", "neomycin", "nitrofurantoin", "nystatin", "ofloxacin", "moxifloxacin",
    "penicillin", "piperacillin", "pyrimethamine", "quinupristin", "rifampin", "rifaximin",
    "sulbactam", "sulfamethoxazole", "synercid", "tetracycline", "tigecycline", "timentin",
    "tobramycin", "trimethoprim", "unasyn", "vancomycin",
]

# Culture window around unit admission, and antibiotic timing around the culture.
CULTURE_WINDOW_HOURS = 24.0
ORDER_AFTER_CULTURE_HOURS = 72.0
ORDER_BEFORE_CULTURE_HOURS = 24.0

# Hospital-acquired infection codes (exact ICD-9 strings).
HOSPITAL_ACQUIRED_CODES = {
    "noso_vap": ["99731"],
    "noso_urinary": ["99664"],
    "noso_cvc": ["99932"],
    "noso_cvc_other": ["99931"],
}

# Comorbidity groups rolled up from the admission flags; renal and liver pass through.
COMORBIDITY_GROUPS = {
    "comorbidity_cardio": ["congestive_heart_failure", "cardiac_arrhythmias", "valvular_disease"],
    "comorbidity_vascular": ["pulmonary_circulation", "peripheral_vascular", "hypertension"],
    "comorbidity_neuro": ["paralysis", "other_neurological"],
    "comorbidity_pneumo": ["chronic_pulmonary"],
    "comorbidity_metabolic": ["diabetes_complicated", "diabetes_uncomplicated", "hypothyroidism"],
    "comorbidity_cancer": ["lymphoma", "metastatic_cancer", "solid_tumor"],
}
COMORBIDITY_PASSTHROUGH = {"comorbidity_renal": "renal_failure", "comorbidity_liver": "liver_disease"}
COMORBIDITY_OUTPUT = [
    "comorbidity_cardio", "comorbidity_vascular", "comorbidity_neuro", "comorbidity_pneumo",
    "comorbidity_metabolic", "comorbidity_renal", "comorbidity_liver", "comorbidity_cancer",
]

# Eligibility.
MIN_AGE = 18
EXCLUDED_UNITS = ["CSRU", "CCU", "TSICU"]
MIN_LOS_DAYS = 1
MIN_FIRST_VENT_HOURS = 24
GAS_WINDOW_BEFORE_HOURS = 6.0
FIRST_DAY_HOURS = 24.0
MIN_SOFA = 2
MIN_LACTATE = 2

# Masked ages of the very old.
MASKED_AGE_ABOVE = 300
MASKED_AGE_VALUE = 89

# Exposure arms on the time-weighted pO2 (right-closed, lowest edge included).
ARM_BREAKS = [0.0, 70.0, 120.0, float("inf")]
ARM_LABELS = ["hypo", "normo", "hyper"]
ARM_LEVELS = ["normo", "hypo", "hyper"]  # baseline first
STUDY_ARMS = ["normo", "hyper"]
ADMISSION_GROUPS = {"EMERGENCY": "Emergency/Urgent", "URGENT": "Emergency/Urgent",
                    "ELECTIVE": "Elective"}

# Model terms shared by the adjusted analyses.
EXPOSURE_TERM = "hypero2_bin"
COVARIATES = [
    "sofa", "comorbidity_liver", "comorbidity_cancer", "lactate_max_firstday",
    "ph_min_firstday", "bicarbonate_min", "bilirubin_max", "creatinine_max", "source_other",
]
MORTALITY_OUTCOMES = ["death_icu", "death_hosp", "death_thirtydays"]
PO2_CUTOFFS = [100, 200, 300]
