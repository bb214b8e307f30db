"""Text expressions: white space, numeric labels and the station name key."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space: Unicode White_Space plus the four ASCII separators.
_EDGE_WHITESPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind, tabs and no-break spaces included."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def is_all_digits(col: Column) -> Column:
    """True when the text is one or more Unicode numeric characters and nothing else.

    Numeric characters include decimal digits in any script, superscripts and fractions
    such as '²' and '½', and Roman numerals; '1.5', '-3' and '87 12' are not numeric.
    """
    return col.rlike(r"\A\p{N}+\z")


@functools.cache
def _ascii_residues() -> tuple[str, str, str, str, str]:
    """What each non-ASCII character leaves in ASCII after NFKD decomposition.

    Built from the Unicode database at first use (a rule, not a hand-written list).
    NFKD decomposes character by character and only reorders combining marks, which are
    never ASCII, so the ASCII part of a decomposed text is the concatenation of each
    character's own ASCII part. Characters leaving one ASCII character (in the Basic
    Multilingual Plane) go to a ``translate`` table; those leaving several, or lying above
    it, go to a map looked up per character. Characters leaving nothing are deleted later.

    Returns the translate pair, the map's keys and values joined by NUL, and a character
    class (as ranges) matching the map's keys.
    """
    single_from, single_to, multi_keys, multi_values = [], [], [], []
    # Unicode assigns no decomposition beyond the first three planes.
    for cp in range(0x80, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if not unicodedata.decomposition(ch):
            continue
        residue = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 0x80)
        if not residue:
            continue
        if len(residue) == 1 and cp < 0x10000:
            single_from.append(ch)
            single_to.append(residue)
        else:
            multi_keys.append(ch)
            multi_values.append(residue)
    ranges: list[list[int]] = []
    for cp in sorted(ord(c) for c in multi_keys):
        if ranges and cp == ranges[-1][1] + 1:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    char_class = "[" + "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" if a != b else f"\\x{{{a:X}}}" for a, b in ranges) + "]"
    return "".join(single_from), "".join(single_to), "\0".join(multi_keys), "\0".join(multi_values), char_class


def ascii_residue(col: Column) -> Column:
    """The ASCII characters NFKD decomposition leaves of a text, other characters kept as they are."""
    single_from, single_to, keys, values, char_class = _ascii_residues()
    translated = F.translate(col, single_from, single_to)
    table = F.map_from_arrays(F.split(F.lit(keys), "\\x00"), F.split(F.lit(values), "\\x00"))
    chars = F.regexp_extract_all(translated, F.lit("(?s)."), 0)
    expanded = F.array_join(F.transform(chars, lambda c: F.coalesce(F.element_at(table, c), c)), "")
    needs_table = translated.rlike(r"[^\x00-\x7F]") & translated.rlike(char_class)
    return F.when(needs_table, expanded).otherwise(translated)


def fold_ascii(decomposed: Column) -> Column:
    """The key of decomposed text: drop non-ASCII, upper-case, other characters to spaces, trim."""
    ascii_only = F.regexp_replace(decomposed, r"[^\x00-\x7F]", "")
    spaced = F.regexp_replace(F.upper(ascii_only), r"[^A-Z0-9]+", " ")
    return F.trim(spaced)


def name_key(col: Column) -> Column:
    """Matching key of a station name.

    NFKD decomposition, then deletion of every non-ASCII character, upper-casing, each
    run of characters other than A-Z and 0-9 replaced by one space, and trimming. Deletion
    comes before spacing, so a curly apostrophe joins its neighbours while a straight one
    separates them. Null stays null; text of punctuation only gives ''.

    Runs entirely in the JVM: the decomposition is a character table applied with
    ``translate`` and a map lookup for the few characters that expand to several.
    """
    return fold_ascii(ascii_residue(col))
