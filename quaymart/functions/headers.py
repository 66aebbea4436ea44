"""Normalize raw header fields into column names."""

import re
from collections.abc import Iterable, Mapping

# Maps alternative names to bronze columns. The defaults cover source headers with parenthesized qualifiers.
Aliases = Mapping[str, str]

SOURCE_ALIASES = {
    "order_date_(dateorders)": "order_date_dateorders",
    "shipping_date_(dateorders)": "shipping_date_dateorders",
    "days_for_shipping_(real)": "days_for_shipping_real",
    "days_for_shipment_(scheduled)": "days_for_shipment_scheduled",
}
NO_ALIASES: Aliases = {}


def normalize_names(header: Iterable[str], aliases: Aliases = NO_ALIASES) -> list[str]:
    """Normalize names for the daily load: trim, lowercase and replace each space with an underscore."""
    names = (field.strip().lower().replace(" ", "_") for field in header)
    return [aliases.get(name, name) for name in names]


def normalize_unique_names(
    header: Iterable[str], aliases: Aliases = NO_ALIASES
) -> list[str]:
    """Normalize names for repairs: collapse separators into one underscore and suffix duplicates with _2, _3, ..."""
    names: dict[str, None] = {}
    for field in header:
        normalized = re.sub(r"[ \-/._]+", "_", field.strip().lower())
        base_name = name = aliases.get(normalized, normalized)
        suffix = 1
        while name in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[name] = None
    return list(names)
