"""Detect licence notices by sentence matching, using only built-in Spark functions.

Each normalised sentence is mapped to the IDs of the known licence sentences it contains. Ordered
rules then consume sequences of those IDs, so a 3-clause BSD notice is not also reported as
2-clause BSD. Based on German et al., "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010).
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainfeed.llm import frames
from trainfeed.llm.frames import let
from trainfeed.llm.license_catalog import CATALOG, CATEGORIES, Catalog

UNKNOWN = "UNKNOWN"

_COMMENT_MARKS = r"(?m)^[ \t]*+(?:<!--|[/*#;%-]++)|(?:\*/|-->)[ \t]*+$"
_SENTENCE_END = r"(?<!\bv|\binc|\bltd)[.!?]\s|\n[ \t\r]*+\n"
_NON_WORD_CHARS = r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)"
_NEGATED_GRANT = r"\b(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available) under\b"
_SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*+([\w.+() -]++)"
_SPDX_OPERAND = r"(?:^| OR | AND )[( ]*+(\w[\w.-]*\w\+?)"


def scan_licenses(docs: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Detect the licences in each document's full text, in a single pass with no shuffle.

    Returns one row per input row. ``sentence_ids`` lists the matched licence sentences in order.
    A sentence with legal wording that is not in the catalog is ``UNKNOWN`` and interrupts a rule's
    sequence, so an inserted clause prevents a match. ``licenses`` lists the distinct SPDX
    identifiers found by rules or ``SPDX-License-Identifier`` tags. ``category`` is the most
    restrictive category among them, ``unknown`` if there is legal wording or a tag but no
    catalogued licence, and ``none`` otherwise.

    Null or empty text yields empty lists and ``none``. Null and duplicate IDs are passed through.
    Other columns are ignored, and empty input returns no rows.
    """
    matches = let(
        F.lower("text"),
        lambda lower_text: F.when(
            _has_legal_word(lower_text, catalog),
            F.struct(
                _extract_sentence_ids(lower_text, catalog).alias("ids"),
                _extract_spdx_tags("text").alias("tags"),
            ),
        ),
    )
    empty_array = F.array().cast("array<string>")
    ids = F.coalesce("ids", empty_array)
    tags = F.coalesce("tags", empty_array)
    licenses = F.when(F.size(ids) > 0, _apply_rules(ids, catalog)).otherwise(
        empty_array
    )
    license_info = F.struct(
        F.array_union(licenses, tags).alias("licenses"), ids.alias("sentence_ids")
    )
    return (
        frames.select_texts(docs)
        .select("doc_id", frames.expand_struct_once(matches))
        .select("doc_id", frames.expand_struct_once(license_info))
        .select(
            "doc_id",
            "licenses",
            _resolve_category(catalog).alias("category"),
            "sentence_ids",
        )
    )


def _has_legal_word(lower_text: Column, catalog: Catalog) -> Column:
    return reduce(
        operator.or_, (lower_text.contains(word) for word in catalog.legal_words)
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to single-spaced words and version numbers, with standardised spelling."""
    words = F.regexp_replace(
        F.regexp_replace(sentence, _NON_WORD_CHARS, " "), " {2,}", " "
    )
    normalised = F.replace(F.trim(words), F.lit("licenc"), F.lit("licens"))
    return F.regexp_replace(normalised, _NEGATED_GRANT, "licensed otherwise than")


def _extract_sentence_ids(lower_text: Column, catalog: Catalog) -> Column:
    def match_sentence(sentence: Column) -> Column:
        matches = [
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("id"),
            )
            for name, pattern in catalog.sentences.items()
        ]
        sorted_matches = F.sort_array(
            F.filter(F.array(*matches), lambda match: match["at"] > 0)
        )
        unknown = F.array_compact(
            F.array(F.when(sentence.rlike(catalog.unknown_pattern), UNKNOWN))
        )
        return let(
            F.transform(sorted_matches, lambda match: match["id"]),
            lambda matched_ids: F.when(F.size(matched_ids) > 0, matched_ids).otherwise(
                unknown
            ),
        )

    sentences = F.split(F.regexp_replace(lower_text, _COMMENT_MARKS, ""), _SENTENCE_END)
    legal_sentences = F.filter(
        sentences, lambda sentence: _has_legal_word(sentence, catalog)
    )
    return F.flatten(
        F.transform(F.transform(legal_sentences, _normalise_sentence), match_sentence)
    )


def _apply_rules(ids: Column, catalog: Catalog) -> Column:
    """Apply rules in order, rewriting ``<ID>`` sequences to ``[licence]``; return the licences."""
    encoded = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    for rule in catalog.rules:
        names = rule.sentences.split()
        patterns = (
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in names
        )
        encoded = F.regexp_replace(encoded, "".join(patterns), f"[{rule.license}]")
    return F.regexp_extract_all(encoded, F.lit(r"\[([^\]]+)\]"), 1)


def _extract_spdx_tags(text_col: str) -> Column:
    expressions = F.regexp_extract_all(text_col, F.lit(_SPDX_TAG), 1)
    return F.flatten(
        F.transform(
            expressions, lambda tag: F.regexp_extract_all(tag, F.lit(_SPDX_OPERAND), 1)
        )
    )


def _resolve_category(catalog: Catalog) -> Column:
    licenses_by_category = {
        c: sorted({r.license for r in catalog.rules if r.category == c})
        for c in CATEGORIES
    }
    category_cases = [
        F.when(F.arrays_overlap("licenses", F.lit(names)), category)
        for category, names in licenses_by_category.items()
        if names
    ]
    unknown = F.when(F.size("licenses") + F.size("sentence_ids") > 0, "unknown")
    return F.coalesce(*category_cases, unknown, F.lit("none"))
