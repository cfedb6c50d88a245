"""Category names, labels and codes the jobs match against.

These values must equal the labels used in the published feeds and
statistical sheets, so they are stated here once, as text.
"""

from datetime import date

# Street crime types left out of scope before locating incidents.
STREET_EXCLUDED_TYPES = (
    "Anti-social behaviour", "Bicycle theft", "Burglary", "Criminal damage and arson",
    "Other crime", "Other theft", "Public order", "Shoplifting", "Vehicle crime",
)

# Stop-and-search age bands renamed to the model's labels.
AGE_RANGE_RECODE = {"0-10": ("under 10",), "34+": ("over 34",)}

# Stop-and-search objects folded into the shared crime categories.
SEARCH_OBJECT_GROUPS = {
    "Theft": ("Article for use in theft", "Stolen goods"),
    "Drugs": ("Controlled drugs", "Psychoactive substances"),
    "Weapons": ("Crossbows", "Offensive weapons", "Anything to threaten or harm anyone", "Firearms"),
    "Criminal damage": ("Articles for use in criminal damage",),
}

# Target crime types of the model; None is the unmapped member.
TARGET_CRIME_TYPES = (None, "Drugs", "Weapons", "Violence & sexual crime", "Theft & robbery",
                      "Criminal damage or disorder")
OUTCOME_FLAGS = (0, 1)

# Force-label variants used by the sheets: exact variants, then "contains" rules.
FORCE_ALIASES = (("Dun Varrow", "Dun-Varrow"),)
FORCE_CONTAINS_ALIASES = (("Metropolitan", "Greater Aldmoor"),)

# Columns holding a force label in each statistical sheet, and its first data row.
FORCE_LABEL_COLUMNS = (
    ("firearm_certificates", "f3", 2), ("shotgun_certificates", "f3", 2),
    ("firearm_dealers", "f3", 2), ("certificate_holders", "f3", 2),
    ("firearm_offences_by_area", "f1", 2), ("knife_offences_by_area", "f1", 3),
    ("taser_half_years", "f1", 2), ("drug_seizures", "f1", 2), ("seizure_snapshot", "f1", 2),
    ("taser_annual", "f2", 2),
)

# Firearm injury rows of the injuries sheet.
INJURY_LABELS = {"Fatal injury4": "fatal", "Serious injury5": "serious",
                 "Slight injury": "lesser", "No injury": "no_injury"}

# Location rows of the firearm robbery sheet (bank is Bank plus Building society).
LOCATION_LABELS = {"Shop, stall etc.": "shop", "Garage, service station": "garage",
                   "Post Office": "post_office", "Residential2": "residential",
                   "Public highway": "road", "Other premises or open space": "other"}
BANK_LABELS = ("Bank", "Building society")

# Offence-type rows of the firearm offences sheet.
OFFENCE_TYPE_LABELS = {"Homicide3": "homicide", "Other": "other_violence", "Robbery": "robbery",
                       "Burglary": "burglary", "Criminal damage": "criminal_damage",
                       "Public fear, alarm or distress": "public_fear",
                       "Possession of weapons": "possession", "Other firearm offences": "other"}
# The attempted-murder series changed its label twice; first non-NULL wins.
ATTEMPTED_MURDER_LABELS = (
    "Attempted murder and other most serious violence",
    "Attempted murder and GBH with intent offences4",
    "Attempted murder, assault with intent to cause serious harm and endangering life4",
)

# Heading and national rows of the knife offences by area sheet.
KNIFE_AREA_DROPPED = ("Region", "WALES", "England")
# Annual taser rows that are not forces.
TASER_ANNUAL_DROPPED = ("Wales", "London")
# National area code dropped from the drug deaths sheet.
NATIONAL_AREA_CODE = "E92000001"
# Seizure snapshot rows that are not forces.
SNAPSHOT_EXCLUDED_WORDS = ("England", "British", "Border")
SNAPSHOT_MAX_LABEL = 25

# Drug headings of the survey sheet, with their output column names.
SURVEY_DRUGS = {"Any drug": "avg_any_drug", "Any Class A drug": "avg_any_class_a_drug",
                "Cannabis": "avg_cannabis", "Cocaine": "avg_cocaine", "Ecstasy": "avg_ecstasy",
                "Hallucinogens": "avg_hallucinogens", "Amphetamines": "avg_amphetamines"}
# Survey region label that differs from the official region name.
SURVEY_REGION_ALIASES = (("Humbervale and the Wolds", "Humbervale"),)

# Region of the lookup that has no boundaries.
EXCLUDED_REGION = "Scotland"
# Regions left out when relating seizures to drug harm.
HARM_EXCLUDED_REGIONS = ("Capital", "Wales")

# Calendar of the date dimension: first month and the default "now".
CALENDAR_START = date(2005, 1, 1)
DEFAULT_AS_OF = date(2018, 10, 15)
# Incident months of the feeds.
INCIDENT_FIRST_MONTH = (2010, 12)
INCIDENT_LAST_MONTH = (2018, 7)

#: Labels of the yearly taser sheet that stand for forces although no official name contains them.
TASER_LABEL_EXCEPTIONS = ("Avonmere & Selbrook", "Pelling & Ware", "Ashcombe & Tide")
