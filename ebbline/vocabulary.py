"""Code values used in the extract, and the placeholders that cleaning substitutes for missing values."""

# Account statuses. A closed account counts as churned.
ACTIVE = "Active"
CLOSED = "Closed"

# Client type code for legal entities, and client file completeness flags.
COMPANY = "PM"
FILE_COMPLETE = "YES"
FILE_INCOMPLETE = "NO"

# KYC compliance scores, ordered from lowest to highest risk.
KYC_SCORES = ("LR", "MR", "H1", "H2", "H3")

# Product lines, ordered from lowest to highest churn risk.
PRODUCT_LINES = ("ACCOUNTS", "SAFE.DEPOSIT.BOX", "LENDING", "DEPOSITS")

# Marital status codes for individual clients, mapped to their report labels.
MARITAL_LABELS = {
    "M": "Marié(e)",
    "C": "Célibataire",
    "D": "Divorcé(e)",
    "V": "Veuf/ve",
}

# The catch-all industry code, which is a real code and not a missing value.
OTHER_INDUSTRY = "9000"

# Placeholders for missing values.
UNKNOWN = "INCONNU"
NOT_APPLICABLE = "NON_APPLICABLE"
NO_PRODUCT = "SANS_PRODUIT"
NO_PRODUCT_LINE = "SANS_LIGNE"
NOT_CLOSED = "NON_FERME"
UNKNOWN_REASON = "INCONNUE"
UNKNOWN_LABEL = "Inconnu"

# Replacement token used to mask the bank's name.
MASKED_BANK = "BANK"

# Maximum plausible client age.
MAX_AGE = 100
