"""Column-level helpers shared by all operators."""

from kandis.functions.numbers import (
    EXACT,
    exact,
    half_up,
    mean_half_up,
    sum_half_up,
    ratio_half_up,
    plain_number_text,
    thousands_text,
)
from kandis.functions.text import ascii_fold, phrase_match, shorten
from kandis.functions.ids import hex_id
from kandis.functions.asof import totals_as_of
from kandis.functions.times import epoch_to_timestamp, ntz, ntz_seconds, ntz_text, utc, utc_clock

__all__ = [
    "EXACT",
    "exact",
    "half_up",
    "mean_half_up",
    "sum_half_up",
    "ratio_half_up",
    "plain_number_text",
    "thousands_text",
    "ascii_fold",
    "phrase_match",
    "shorten",
    "hex_id",
    "totals_as_of",
    "epoch_to_timestamp",
    "ntz",
    "ntz_seconds",
    "ntz_text",
    "utc",
    "utc_clock",
]
