"""Column expressions for area labels: codes, padding and display names.

Register exports label each area as ``<code><whitespace><name>``. These
functions split such labels into a code, a five-digit padded code and a
clean display name, using only native Spark expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it within Latin-1: ASCII space and
# controls, the file/group/record/unit separators, NEL and the no-break space.
WS = r"[\s\u001C-\u001F\u0085\u00A0]"

# The same whitespace as a set of characters, for Spark's native trim.
WS_CHARS = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0"

# A label starts with its code: leading ASCII digits followed by whitespace.
CODE_PREFIX = rf"^([0-9]+){WS}+"

# Spanish, Catalan and Valencian articles that exports write after a comma
# ("Alfa, la"); both elided forms use an apostrophe or an acute accent.
ARTICLES = ["el", "la", "los", "las", "els", "les", "l'", "l´"]
ELIDED_ARTICLES = ["l'", "l´"]

# Rule 1 of the display name: "<base>,<whitespace><article>" at the end.
# The base is greedy, so the last comma before the article is the split point.
TRAILING_ARTICLE = rf"(?i)^([^\n]+),{WS}+({'|'.join(ARTICLES)})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and no-break spaces."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def extract_code(label: Column | str) -> Column:
    """Leading digits of a label when whitespace follows them, else null.

    The anchored pattern matches at most once; taking element 0 of all
    matches gives null without a second evaluation of the regex (filters on
    derived columns are pushed into the parse with this expression inlined).
    """
    return F.get(F.regexp_extract_all(_col(label), F.lit(CODE_PREFIX), 1), 0)


def pad_code(code: Column | str, width: int = 5) -> Column:
    """Left-pad a code with zeros to ``width`` characters; never truncates."""
    c = _col(code)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def strip_code(label: Column | str, code: Column | None = None) -> Column:
    """Remove a leading code and its whitespace, then trim the rest.

    When the code was already extracted (``code``), the label is cut after
    it without running the regex again: the whitespace that follows the code
    is removed by the trim."""
    lab = _col(label)
    if code is None:
        return trim_ws(F.regexp_replace(lab, CODE_PREFIX, ""))
    rest = F.when(code.isNotNull(), F.substring(lab, F.length(code) + F.lit(1), F.lit(1 << 30)))
    return trim_ws(rest.otherwise(lab))


def trailing_article(stripped: Column | str) -> Column:
    """The trailing article of a stripped name, or ``''`` when it has none.
    Names without a comma skip the regex."""
    s = _col(stripped)
    return F.when(F.instr(s, ",") > 0, F.regexp_extract(s, TRAILING_ARTICLE, 2)).otherwise(
        F.when(s.isNotNull(), F.lit(""))
    )


def article_base(stripped: Column | str) -> Column:
    """The text before the trailing article's comma, untrimmed."""
    s = _col(stripped)
    return F.when(F.instr(s, ",") > 0, F.regexp_extract(s, TRAILING_ARTICLE, 1))


def normalize_name(
    stripped: Column | str, article: Column | None = None, base: Column | None = None
) -> Column:
    """Display name of a label whose code is already stripped.

    The first matching rule wins, and rules never combine:
    1. a trailing ``, <article>`` moves to the front (``Alfa, la`` -> ``La Alfa``;
       elided ``l'`` / ``l´`` give ``L'Alfa`` with no space);
    2. a bilingual ``A/B`` keeps the trimmed text before the first slash;
    3. anything else is returned unchanged.

    ``article`` and ``base`` may be passed as columns computed in an earlier
    projection, so each regex runs once per row.
    """
    s = _col(stripped)
    article = trailing_article(s) if article is None else article
    base = trim_ws(article_base(s) if base is None else base)
    moved = F.when(
        F.lower(article).isin(*ELIDED_ARTICLES), F.concat(F.lit("L'"), base)
    ).otherwise(
        F.concat(
            F.upper(F.substring(article, 1, 1)),
            F.lower(F.substring(article, 2, 100)),
            F.lit(" "),
            base,
        )
    )
    return (
        F.when(article != "", moved)
        .when(F.instr(s, "/") > 0, trim_ws(F.substring_index(s, "/", 1)))
        .otherwise(s)
    )


def clean_name(label: Column | str) -> Column:
    """Display name of a raw label: code removed, trimmed, then normalised once."""
    return normalize_name(strip_code(label))


def province_of(code5: Column | str) -> Column:
    """Province code of a padded area code: all but the last three characters,
    without leading zeros (``01001`` -> ``1``)."""
    c = _col(code5)
    prefix = F.substring(c, F.lit(1), F.length(c) - 3)
    return F.regexp_replace(prefix, "^0+", "")
