"""Text predicates, column-name tidying and folder labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.columns import as_column

# Characters a folder label keeps: Unicode letters and digits, '-', '_' and
# the plain space U+0020. Everything else is removed.
LABEL_REJECTED = r"[^\p{L}\p{N}_ -]"

DEFAULT_LABEL = "Unknown"


def tidy_name(name: str) -> str:
    """Tidy a header or column name.

    Spaces around it go, then every inner space and '.' becomes '_'. Case and
    hyphens stay, so ``' code '`` gives ``code`` and ``'product.name'`` gives
    ``product_name``.
    """
    return name.strip(" ").replace(" ", "_").replace(".", "_")


def tidy_name_expr(col: Column | str) -> Column:
    """The same tidying as :func:`tidy_name`, as a Column expression."""
    return F.translate(F.trim(as_column(col)), " .", "__")


def is_present(col: Column | str) -> Column:
    """True when the value is not null. NaN counts as present."""
    return as_column(col).isNotNull()


def is_non_blank(col: Column | str) -> Column:
    """True when the text is non-empty after removing spaces at both ends.

    Only U+0020 is removed: a tab or a no-break space counts as text. Null
    gives null, which a filter treats as false.
    """
    return F.trim(as_column(col)) != F.lit("")


def lacks_text(col: Column | str, text: str) -> Column:
    """True when the value does not contain ``text`` (case-sensitive).

    Like SQL ``NOT LIKE '%text%'``, a null value gives null and so fails a
    filter.
    """
    return ~as_column(col).contains(F.lit(text))


def sanitize_label(col: Column | str, max_len: int = 100, default: str = DEFAULT_LABEL) -> Column:
    """Turn free text into a label that is safe as a folder name.

    Null or empty text gives ``default``. Otherwise only letters, digits, '-',
    '_' and spaces are kept, in order, and the result is cut to ``max_len``
    code points. So ``'!!!'`` gives ``''``, not ``default``.
    """
    c = as_column(col)
    cleaned = F.substring(F.regexp_replace(c, LABEL_REJECTED, ""), 1, max_len)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(cleaned)
