"""Brazilian state names to two-letter codes.

Matching is exact: the text must equal one of the 27 full names, accented and
in composed Unicode form. Anything else (a code such as 'SP', other case,
surrounding spaces, decomposed accents, null) maps to null, which keeps the
silver tables honest about dirty location lists instead of guessing.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 26 states and the Federal District, full name -> code, in alphabetical order.
_STATES = [
    ("Acre", "AC"),
    ("Alagoas", "AL"),
    ("Amapá", "AP"),
    ("Amazonas", "AM"),
    ("Bahia", "BA"),
    ("Ceará", "CE"),
    ("Distrito Federal", "DF"),
    ("Espírito Santo", "ES"),
    ("Goiás", "GO"),
    ("Maranhão", "MA"),
    ("Mato Grosso", "MT"),
    ("Mato Grosso do Sul", "MS"),
    ("Minas Gerais", "MG"),
    ("Pará", "PA"),
    ("Paraíba", "PB"),
    ("Paraná", "PR"),
    ("Pernambuco", "PE"),
    ("Piauí", "PI"),
    ("Rio de Janeiro", "RJ"),
    ("Rio Grande do Norte", "RN"),
    ("Rio Grande do Sul", "RS"),
    ("Rondônia", "RO"),
    ("Roraima", "RR"),
    ("Santa Catarina", "SC"),
    ("São Paulo", "SP"),
    ("Sergipe", "SE"),
    ("Tocantins", "TO"),
]

# Names are pinned to composed (NFC) form so the lookup never depends on how
# this file was saved.
STATE_CODES: dict[str, str] = {unicodedata.normalize("NFC", n): c for n, c in _STATES}


def _state_map() -> Column:
    pairs = []
    for name, code in STATE_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.create_map(*pairs)


def state_code(c: Column | str) -> Column:
    """Two-letter code of an exactly spelled full state name, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(_state_map(), c)


def is_known_state(c: Column | str) -> Column:
    """True when the text is exactly one of the 27 full state names (false for null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(list(STATE_CODES)), F.lit(False))
