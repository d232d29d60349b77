"""Channel-name normalisation.

Display names of tags carry device prefixes, units and numbering ("1#负载率(%)"). Jobs match a
tag to a channel by what remains of the name once those are removed. The rule:

1. delete every ASCII letter, digit and ASCII punctuation character except the double quote,
   and the full-width exclamation mark;
2. turn the full-width parentheses and comma into spaces;
3. trim Unicode white space (U+3000 included) at both ends; inner spaces stay.

Different tags of one device may normalise to the same channel; jobs then average them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Step 1: ASCII 0x21 and 0x23..0x7E (all printable ASCII but space and '"'), and '！'.
_STRIP_PATTERN = "[\\x21\\x23-\\x7E！]"
# Step 2: full-width '（', '）' and '，' become spaces.
_TO_SPACE_FROM = "（），"
_TO_SPACE_TO = "   "
# Step 3: Unicode-aware white space at either end.
_TRIM_PATTERN = "(?U)^\\s+|\\s+$"


def strip_name_symbols(name) -> Column:
    col = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def normalise_channel(name) -> Column:
    """Display name -> channel name (NULL stays NULL; the result may be empty)."""
    stripped = F.translate(strip_name_symbols(name), _TO_SPACE_FROM, _TO_SPACE_TO)
    return F.regexp_replace(stripped, _TRIM_PATTERN, "")
