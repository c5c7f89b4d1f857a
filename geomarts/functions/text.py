"""Text-to-number expressions for hand-edited input files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_comma_to_double(text) -> Column:
    """Read a number written with a decimal comma (``-33,9117``) as a double.

    Surrounding blanks are ignored.  Text that is not a number gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.trim(text), ",", ".").try_cast("double")
