"""Text normalisation used before matching people by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One-for-one letter folding of the study's plain-text function: each letter
# of the first string becomes the letter at the same place in the second.
FOLD_FROM = "šžþàáâãäåçèéêëìíîïðñòóôõöùúûüýŠŽÞÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖÙÚÛÜÝ"
FOLD_TO = "szyaaaaaaceeeeiiiidnooooouuuuyszyAAAAAACEEEEIIIIDNOOOOOUUUUY"

# Ligatures expanded after the one-for-one folding.
LIGATURES = (("œ", "oe"), ("ß", "ss"), ("æ", "ae"), ("ø", "oe"))


def fold_accents(col: Column) -> Column:
    """Map accented Latin letters one-for-one to plain ones."""
    return F.translate(col, FOLD_FROM, FOLD_TO)


def expand_ligatures(col: Column) -> Column:
    """Replace the lower-case ligatures œ, ß, æ, ø by two letters."""
    out = col
    for old, new in LIGATURES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def to_plain(col: Column) -> Column:
    """Accent folding followed by ligature expansion."""
    return expand_ligatures(fold_accents(col))


def normalize_name(col: Column) -> Column:
    """Upper-case (full Unicode case mapping, so ß becomes SS), then fold.

    Folding follows upper-casing, so only the upper-case half of the table
    applies: Œ, Æ and Ø stay, and Š, Ž, Þ become lower-case s, z, y.
    White space is kept as it is.
    """
    return to_plain(F.upper(col))


def upper_code(col: Column) -> Column:
    """School codes are upper case; some rows store them in lower case."""
    return F.upper(col)
