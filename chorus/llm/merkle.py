"""Fingerprints of documents as Merkle trees over sections and paragraphs.

A text is cut at blank lines into sections, at line ends into paragraphs, and
each paragraph into leaves of five words. A paragraph's node hashes its text, a
section's node its paragraphs' nodes, and the root the sections' nodes. So equal
roots mean equal texts, and the branches that differ show where an edit lies.

A fingerprint is text: ``root/section/section``; a section is its node and its
paragraphs, separated by dots; a paragraph is its node, a colon and its leaves
of six hex digits each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Five words with the blanks around them; longer words count as several.
LEAF = r"\s*(?:\S{1,32}\s*){1,5}|\s+"
NODE, ROOT, LEAF_DIGITS = 12, 32, 6


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text (null: that of the empty text)."""
    text = F.coalesce(text, F.lit(""))

    def leaf(words):
        return F.right(F.concat(F.lit("00000"), F.hex(F.xxhash64(words))), F.lit(LEAF_DIGITS))

    def paragraph(line):
        leaves = F.transform(F.regexp_extract_all(line, F.lit(LEAF), F.lit(0)), leaf)
        return F.concat(F.left(F.sha2(line, 256), F.lit(NODE)), F.lit(":"), F.array_join(leaves, ""))

    def section(part):
        return F.array_join(F.transform(F.split(part, "\n", -1), paragraph), ".")

    def node(branches):
        return F.sha2(F.regexp_replace(branches, ":[0-9A-F]*", ""), 256)

    def with_node(branches):
        return F.concat(F.left(node(branches), F.lit(NODE)), F.lit("."), branches)

    sections = F.array_join(F.transform(F.transform(F.split(text, "\n\n", -1), section), with_node), "/")
    # One pass over the finished branches; the text is not read again for the root.
    return F.element_at(F.transform(F.array(sections), lambda s: F.concat(
        F.left(node(s), F.lit(ROOT)), F.lit("/"), s)), 1)


def leaves(mark: Column) -> Column:
    """The distinct leaves of a fingerprint."""
    joined = F.array_join(F.regexp_extract_all(mark, F.lit(":([0-9A-F]*)"), F.lit(1)), "")
    return F.array_distinct(F.regexp_extract_all(joined, F.lit("[0-9A-F]{%d}" % LEAF_DIGITS), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """How much of two texts is alike, 0 to 1, from their fingerprints alone.

    1 if the roots are equal; else twice the shared leaves over all leaves.
    """
    a, b = leaves(one), leaves(other)
    shared = F.size(F.array_intersect(a, b)) * 2.0
    return (F.when(F.left(one, F.lit(ROOT)) == F.left(other, F.lit(ROOT)), 1.0)
            .otherwise(F.coalesce(F.try_divide(shared, F.size(a) + F.size(b)), F.lit(0.0))))


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Numbers, from 0, of the paragraphs of the first text that the second does not have.

    Sections whose nodes are equal are passed over without looking inside.
    """
    def branches(mark):
        return F.slice(F.split(mark, "/"), 2, 1 << 30)

    def nodes(part):
        return F.slice(F.regexp_extract_all(part, F.lit(r"(?:^|\.)([0-9a-f]{%d})" % NODE), F.lit(1)), 2, 1 << 30)

    known = F.transform(branches(other), lambda s: F.left(s, F.lit(NODE)))
    theirs = F.flatten(F.transform(branches(other), nodes))
    ours = F.flatten(F.transform(branches(one), lambda s: F.transform(nodes(s), lambda n: F.when(
        ~F.array_contains(known, F.left(s, F.lit(NODE))), n))))
    changed = F.transform(ours, lambda n, i: F.when(n.isNotNull() & ~F.array_contains(theirs, n), i))
    return F.filter(changed, lambda i: i.isNotNull())
