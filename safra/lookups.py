"""Fixed vocabularies of the municipal crop statistics.

These values come from the statistics office's publications and must be
matched exactly: the labels of the four measured variables, the text
markers that stand in for numbers, the 27 two-digit state codes and the
five macro-regions.  Operators take them as parameters with these values
as defaults, so the same code works on other long-format panels.
"""

from __future__ import annotations

# Variable label prefix -> wide column name. Matching is a case-sensitive
# prefix test on the trimmed label, in this order.
VARIABLES: dict[str, str] = {
    "Área plantada": "area_plantada_ha",
    "Área colhida": "area_colhida_ha",
    "Quantidade produzida": "quantidade_t",
    "Valor da produção": "valor_producao_mil_reais",
}

MEASURES: tuple[str, ...] = tuple(VARIABLES.values())

# Text the publisher writes instead of a number: "-" (zero, published as
# unknown), ".." (not available), "..." (not applicable), "X" (withheld),
# plus empty text, one space and "nan". All of them become NULL, never 0.
NULL_MARKERS: tuple[str, ...] = ("-", "..", "...", "X", "", " ", "nan")

# Markers counted by the marker frequency report, after trimming.
REPORTED_MARKERS: tuple[str, ...] = ("-", "..", "...", "X", "", "nan")

# Two-digit state code (the first two digits of a municipality code) -> state.
STATE_BY_CODE: dict[int, str] = {
    11: "RO", 12: "AC", 13: "AM", 14: "RR", 15: "PA", 16: "AP", 17: "TO",
    21: "MA", 22: "PI", 23: "CE", 24: "RN", 25: "PB", 26: "PE", 27: "AL",
    28: "SE", 29: "BA", 31: "MG", 32: "ES", 33: "RJ", 35: "SP",
    41: "PR", 42: "SC", 43: "RS", 50: "MS", 51: "MT", 52: "GO", 53: "DF",
}

# Macro-region -> its states.
REGIONS: dict[str, tuple[str, ...]] = {
    "N": ("RO", "AC", "AM", "RR", "PA", "AP", "TO"),
    "NE": ("MA", "PI", "CE", "RN", "PB", "PE", "AL", "SE", "BA"),
    "SE": ("MG", "ES", "RJ", "SP"),
    "S": ("PR", "SC", "RS"),
    "CO": ("MS", "MT", "GO", "DF"),
}

REGION_BY_STATE: dict[str, str] = {uf: reg for reg, ufs in REGIONS.items() for uf in ufs}

# Header label terms that identify each role of an extract record. A role
# takes the first D-key ending in the given letter whose label contains the
# term, ignoring case; the place roles fall back to the state-level term.
PLACE_TERMS: tuple[str, ...] = ("município", "unidade da federação")
VARIABLE_TERM = "variável"
YEAR_TERM = "ano"
CROP_TERM = "produto"

# Constant crop group of the product dimension.
CROP_GROUP = "Grãos"

# Crop analysed by the top-producers report.
DEFAULT_CROP = "Soja (em grão)"

# Thresholds of the percentage rankings: minimum share of national tonnes
# and minimum planted area.
MIN_SHARE = 0.01
MIN_AREA_HA = 100_000
