"""Text expressions: count parsing, archive file names, report lines and label folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters treated as white space when trimming page text: the set Python's str.isspace()
#: accepts (ASCII controls \t \n \v \f \r and \x1c-\x1f, NEL, no-break space, Ogham space,
#: the U+2000 spaces, line and paragraph separators, narrow and medium spaces, ideographic space).
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

#: A plain integer: optional sign, then one or more ASCII digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c) -> Column:
    """Remove white space of any kind (see WHITE_SPACE_CLASS) at both ends."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def parse_count(c) -> Column:
    """Results text to a listing count, or null when it is not a plain integer.

    Every comma is removed and outer white space trimmed; what remains must be an optional
    sign and ASCII digits that fit a signed 64-bit integer. So ``1,234`` gives 1234 and
    ``1,2,3`` gives 123, while ``n/a``, ``12.5``, ``1e3``, ``1_000`` and ``1,234 rentals`` give null.
    """
    cleaned = trim_white_space(F.regexp_replace(_col(c), ",", ""))
    return F.when(cleaned.rlike(PLAIN_INTEGER), cleaned.try_cast("long"))


def archive_name(region, band) -> Column:
    """Archive file name of a target: ``<region>_<band>.html`` with spaces made underscores."""
    return F.translate(F.concat(_col(region), F.lit("_"), _col(band), F.lit(".html")), " ", "_")


def tsv_line(*cells) -> Column:
    """Tab-joined report line; a null cell is an empty field, so the field count is fixed.

    Nothing is quoted or escaped: labels are copied as they are.
    """
    return F.concat_ws("\t", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cells])


def fold_label(text: str | None) -> str | None:
    """Normal form of an area label: NFC, case folded, trimmed, inner white space collapsed.

    Accents are kept, so Côte and Cote stay different.
    """
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


@F.pandas_udf(T.StringType())
def folded_label(labels: pd.Series) -> pd.Series:
    """Column form of :func:`fold_label`, vectorised over Arrow batches."""
    return labels.map(fold_label, na_action="ignore")
