"""Default rule tables for cardiovascular drug claims, for teams without their own rules yet."""

from pyspark.sql import DataFrame, SparkSession

from rxlantern.runtime import create_local_df
from rxlantern.sources import schemas

# Canonical specialty -> lowercase synonyms.
SPECIALTY_SPELLINGS = {
    "Cardiology": ["cardiology", "cardiologist"],
    "Internal Medicine": ["internal medicine", "int. medicine"],
    "Family Practice": ["family practice", "family medicine"],
    "Endocrinology": ["endocrinology", "endocrinologist"],
    "Geriatric Medicine": ["geriatric medicine", "geriatrics"],
    "Nephrology": ["nephrologist"],
    "Neurology": ["neurologist"],
    "General Practice": ["general practice"],
    "Nurse Practitioner": ["np"],
    "Physician Assistant": ["pa"],
}

# (drug name, drug class, default specialty for claims that have none).
DRUGS = [
    ("Lisinopril", "blood pressure", "Internal Medicine"),
    ("Atorvastatin", "cholesterol", "Internal Medicine"),
    ("Metoprolol Succinate", "blood pressure", "Cardiology"),
    ("Amlodipine", "blood pressure", "Internal Medicine"),
    ("Losartan Potassium", "blood pressure", "Internal Medicine"),
    ("Carvedilol", "heart failure", "Cardiology"),
    ("Lipitor", "cholesterol", "Cardiology"),
    ("Crestor", "cholesterol", "Internal Medicine"),
    ("Entresto", "heart failure", "Cardiology"),
    ("Eliquis", "clotting", "Cardiology"),
    ("Xarelto", "clotting", "Cardiology"),
    ("Jardiance", "diabetes", "Endocrinology"),
    ("Farxiga", "diabetes", "Endocrinology"),
    ("Repatha", "cholesterol", "Cardiology"),
    ("Praluent", "cholesterol", "Cardiology"),
]

# Sales territory -> space-separated state codes.
TERRITORIES = {
    "West": "CA WA OR NV AZ CO UT MT ID WY",
    "South": "TX FL GA NC SC AL TN MS LA AR OK VA WV KY DC",
    "Northeast": "NY PA NJ MA CT RI NH VT ME DE MD",
    "Midwest": "IL OH MI IN WI MN MO IA KS NE ND SD",
    "Southwest": "NM",
    "Pacific": "HI AK",
}


def build_starter_rules(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the three default rule tables, keyed by table name."""
    synonyms = [
        (spelling, name)
        for name, spellings in SPECIALTY_SPELLINGS.items()
        for spelling in spellings
    ]
    states = [
        (state, name) for name, codes in TERRITORIES.items() for state in codes.split()
    ]
    return {
        "specialty_synonyms": create_local_df(
            spark, synonyms, schemas.SPECIALTY_SYNONYMS
        ),
        "drug_catalog": create_local_df(spark, DRUGS, schemas.DRUG_CATALOG),
        "state_territories": create_local_df(spark, states, schemas.STATE_TERRITORIES),
    }
