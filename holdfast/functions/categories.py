"""Business groupings for contract status, technology and sales channel."""

from holdfast.functions.sql import is_in, literal, recode

MISSING = "Missing"

# Maps contract status to a band based on proximity to being out of contract (OOC).
CONTRACT_BANDS = {
    "01 Early Contract": "in_contract",
    "02 In Contract": "in_contract",
    "03 Soon to be OOC": "approaching_ooc",
    "04 Coming OOC": "approaching_ooc",
    "05 Newly OOC": "ooc",
    "06 OOC": "ooc",
}

# Maps access technology to its generation.
TECHNOLOGY_GROUPS = {
    "MPF": "legacy",
    "FTTC": "standard_fibre",
    "GFAST": "next_gen",
    "FTTP": "next_gen",
}

# Maps sales channel to its reporting group.
CHANNEL_GROUPS = {
    "Online - Affiliate": "Online",
    "Online - Search": "Online",
    "Online - Ambient": "Online",
    "Online - Other": "Other",
    "Migrated Customer": "Migrated_Customer",
    "Inbound": "Inbound",
    "Partners": "Partners",
    "Retail": "Retail",
    "Webchat": "Webchat",
    "Field": "Other",
    "Outbound": "Other",
    "Other": "Other",
}


def fill_missing_category(expr: str) -> str:
    """Replace null with the `MISSING` category."""
    return f"coalesce({expr}, {literal(MISSING)})"


def normalize_contract_status(status: str) -> str:
    """Return the status if it is one of the six known values, otherwise 'unknown'."""
    return f"IF({is_in(status, CONTRACT_BANDS)}, {status}, 'unknown')"


def contract_band(status: str) -> str:
    """Map a contract status to in_contract, approaching_ooc, ooc or unknown."""
    return recode(status, CONTRACT_BANDS, "unknown")


def technology_group(technology: str) -> str:
    """Map a technology to legacy, standard_fibre, next_gen or unknown."""
    return recode(technology, TECHNOLOGY_GROUPS, "unknown")


def channel_group(channel: str) -> str:
    """Map a sales channel to its reporting group, defaulting to 'Unknown'."""
    return recode(channel, CHANNEL_GROUPS, "Unknown")
