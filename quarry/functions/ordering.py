"""Sort keys for orders other than Spark's UTF-8 byte order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_sort_key(text: Column | str) -> Column:
    """Binary key whose byte order equals UTF-16 code-unit order of ``text``.

    Big-endian UTF-16 compares unit by unit when read as unsigned bytes, so a
    character from U+E000 to U+FFFF sorts after a supplementary-plane one, as in
    Java's ``String.compareTo``.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.encode(col, "UTF-16BE")
