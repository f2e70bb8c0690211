"""String column expressions: Unicode trimming, title casing, slugs and path pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.settings import WHITE_SPACE


def unicode_trim(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tab, no-break space, ideographic
    space, ...); inner characters are kept, '' stays '', null stays null.

    `F.trim` only strips the ASCII space, so the full White_Space set is passed to `btrim`,
    which stays a codegen-friendly string function instead of a regex.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def title_case(col: Column | str) -> Column:
    """Capitalise the first letter of each run of letters and lower-case the rest, so
    'social_shop' gives 'Social_Shop' and 'b2b_portal' gives 'B2B_Portal'.

    Built from higher-order array functions so it stays on the JVM: each character is
    upper-cased when the character before it is not a letter.
    """
    c = F.col(col) if isinstance(col, str) else col
    chars = F.split(c, "")
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def slug(col: Column | str) -> Column:
    """Dataset name of a source: lower case, each space replaced by '_'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def base_name(path: Column | str) -> Column:
    """Part of a path after its last '/', exactly as written."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def first_word(col: Column | str) -> Column:
    """First space-separated word of a file name without its extension."""
    c = F.col(col) if isinstance(col, str) else col
    stem = F.regexp_replace(c, r"\.[^.]*$", "")
    return F.split(stem, " ").getItem(0)
