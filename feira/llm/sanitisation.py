"""Information-theoretic sanitisation of personal data (PII), using only built-in Spark functions.

Regexes detect the protected entities: email addresses, IP addresses, card and phone numbers.
Masking them is not enough if another word in the text, such as a rare surname, re-identifies them.
An entity c that few documents mention has an information content of IC(c) = -log p(c) bits, of
which a term t reveals PMI(c; t) = log p(c | t) / p(c). Both probabilities are estimated from the
corpus. A term's disclosure risk is the ratio PMI / IC: 0 if it is independent of c, and 1 if it
occurs only with c.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    isnull,
    left,
    length,
    lit,
    log,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    rint,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from feira.functions.columns import alias_columns
from feira.llm.corpus import (
    join_annotations,
    persist_to_storage,
    text_digest,
    join_by_text_digest,
)
from feira.operators.frames import union_by_name
from feira.sources.parquet import materialize

# Entity regexes by kind. The leading assertions and possessive quantifiers do not affect matches;
# they keep matching linear and avoid stack overflows on very long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_IPV4_OCTETS_PATTERN = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"
_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}++"
_SPAN_COLUMNS = ("start", "end", "first_byte", "last_byte")


def sanitise(
    docs: DataFrame,
    *,
    protected: Sequence[str] = (),
    context_chars: int = 40,
    generalise_threshold: float = 0.9,
    remove_threshold: float = 0.97,
    min_contexts: int = 3,
) -> DataFrame:
    """Add ``sanitised``, the text with personal data redacted, and ``spans``, the redacted ranges.

    Each entity is masked with its kind, such as ``[EMAIL]``; ``protected`` lists additional
    entities of kind "name". A term co-occurs with an entity in every text that contains both, at
    any distance. Rare words co-occur by chance, so a link requires ``min_contexts`` distinct texts,
    or one in which the term is within ``context_chars`` characters of the entity. In documents that
    mention the entity, linked terms with a disclosure risk of at least ``generalise_threshold`` are
    replaced by their class (``[NUMBER]``, ``[PROPER_NOUN]`` or ``[WORD]``), and those at or above
    ``remove_threshold`` are removed. If ``min_contexts`` distinct texts confirm the link of a
    removed term, it is removed from all documents.

    ``spans`` lists (kind, start, end) in code points, sorted by start and then by kind in
    ``PATTERNS`` order; terms have the kind "term". Entities of different kinds may overlap and are
    masked together. Texts without matches, including null and empty ones, are unchanged and have no
    spans. Duplicate texts get the same result and add no evidence for or against a link, because
    all counts are over distinct texts.
    """
    patterns = dict(PATTERNS)
    if names := sorted(filter(None, protected), key=len, reverse=True):
        alternation = "|".join(map(re.escape, names))
        patterns["name"] = (
            f"(?<!{_TERM_CHAR_PATTERN})(?iu:{alternation})(?!{_TERM_CHAR_PATTERN})"
        )
    texts = docs.select("text")
    matching_texts = find_matching_texts(texts, patterns)
    mentions = find_mentions(matching_texts, patterns, context_chars)
    cooccurrences = find_cooccurrences(matching_texts, mentions)
    links = compute_disclosure_risk(texts, cooccurrences, min_contexts)
    risky_links = persist_to_storage(
        links.filter(col("disclosure") >= generalise_threshold)
    )

    pair_key = concat_ws(" ", "entity", "term").alias("pair")
    text_pairs = cooccurrences.select(pair_key, "key", "term")
    risky_terms = join_annotations(
        text_pairs, risky_links.select(pair_key, "disclosure"), "pair"
    ).drop("pair")
    removable_links = risky_links.filter(col("disclosure") >= remove_threshold)
    confirmed_links = removable_links.filter(col("contexts") >= min_contexts)
    global_blocklist = confirmed_links.groupBy("term").agg(
        F.max("disclosure").alias("disclosure")
    )
    if not confirmed_links.isEmpty():
        keyed_texts = texts.withColumn("key", text_digest())
        terms = keyed_texts.select("key", explode(_extract_terms("text")).alias("term"))
        risky_terms = risky_terms.unionByName(
            join_annotations(terms, global_blocklist, "term")
        )
    risky_terms = persist_to_storage(
        risky_terms.groupBy("key", "term").agg(F.max("disclosure").alias("disclosure"))
    )

    mask = concat(lit("["), upper("kind"), lit("]")).alias("substitute")
    edits = mentions.select("key", "kind", *_SPAN_COLUMNS, mask)
    edits = edits.unionByName(_build_term_edits(texts, risky_terms, remove_threshold))
    joined, edits_col = join_by_text_digest(
        docs, _group_edits_by_text(edits, [*patterns, "term"])
    )
    spans = expr(
        f"coalesce(transform({edits_col}, e -> struct(e.kind, e.start, e.end)), array())"
    )
    sanitised_text = when(isnull(edits_col), col("text")).otherwise(
        _apply_edits(col(edits_col))
    )
    return joined.withColumns({"spans": spans, "sanitised": sanitised_text}).drop(
        edits_col
    )


def find_matching_texts(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return each distinct ``text`` that matches any pattern, with its digest as ``key``."""
    matching_texts = texts.filter(col("text").rlike("|".join(patterns.values())))
    return persist_to_storage(
        matching_texts.distinct().withColumn("key", text_digest())
    )


def find_mentions(
    matching_texts: DataFrame, patterns: Mapping[str, str], context_chars: int
) -> DataFrame:
    """Return the valid entity mentions in each distinct text, with offsets and context terms."""
    matches = union_by_name(
        _find_matches(matching_texts, pattern, context_chars).withColumn(
            "kind", lit(kind)
        )
        for kind, pattern in patterns.items()
    )
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    is_valid = (
        when(kind == "ip", col("value").rlike(_IPV4_OCTETS_PATTERN))
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )
    normalised_value = when(kind.isin("card", "phone"), digits).otherwise(
        lower("value")
    )
    return persist_to_storage(
        matches.filter(is_valid).withColumn(
            "entity", concat_ws(":", kind, normalised_value)
        )
    )


def find_cooccurrences(matching_texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return one row per ``entity``, ``key`` of a text that mentions it, and ``term`` in that text.

    ``near`` flags terms inside the context window, and ``mentioned`` counts the entity's texts.
    Entities that occur in exactly the same texts have identical counts, so only the first is kept
    as a representative. This avoids cross joining a long list of addresses with all of its terms.
    """
    text_set_hash = struct(*(bit_xor(xxhash64(lit(seed), "key")) for seed in range(2)))
    by_entity = mentions.select("entity", "key").distinct().groupBy("entity")
    entities = by_entity.agg(
        count("*").alias("mentioned"), text_set_hash.alias("texts")
    )
    representative = F.min("entity").over(Window.partitionBy("texts")).alias("first")
    annotated_mentions = join_annotations(
        mentions, entities.select("entity", "mentioned", representative), "entity"
    )
    contexts = annotated_mentions.groupBy(
        "key", col("first").alias("entity"), "mentioned"
    ).agg(flatten(collect_set("context")).alias("context"))
    with_terms = contexts.join(matching_texts, "key").withColumn(
        "terms", _extract_terms("text")
    )
    near_terms = array_intersect("terms", "context")
    far_terms = array_except("terms", "context")
    passthrough_cols = ["key", "entity", "mentioned"]
    term_lists = with_terms.select(
        *passthrough_cols,
        F.size(near_terms).alias("n_near"),
        concat(near_terms, far_terms).alias("terms"),
    )
    exploded = persist_to_storage(term_lists).select(
        *passthrough_cols, "n_near", posexplode("terms").alias("pos", "term")
    )
    return exploded.selectExpr(*passthrough_cols, "term", "pos < n_near AS near")


def compute_disclosure_risk(
    texts: DataFrame, cooccurrences: DataFrame, min_contexts: int
) -> DataFrame:
    """Score each linked ``entity`` and ``term``, and count the texts with both (``contexts``).

    ``disclosure`` is computed over distinct texts: p(c | t) is the fraction of texts with the term
    that mention the entity, and p(c) is the fraction of all texts that do. An entity mentioned in
    every text carries no information, so its disclosure risk is 0.
    """
    # If an entity occurs in only one text, distant terms can neither create nor add to a link.
    candidates = cooccurrences.filter(
        col("near") | (col("mentioned") >= min(2, min_contexts))
    )
    pairs = candidates.groupBy("entity", "mentioned", "term").agg(
        *alias_columns(contexts="count(*)", near="any(near)")
    )
    pairs = persist_to_storage(
        pairs.filter(col("near") | (col("contexts") >= min_contexts))
    )
    text_counts = materialize(
        texts.dropna().groupBy(text_digest().alias("key")).count()
    )
    # Catalyst would push a semi join below the aggregation, shuffling every term of every text.
    term_counts = _count_texts_by_term(texts, text_counts.read()).join(
        pairs.select("term").distinct(), "term"
    )

    prior = col("mentioned") / text_counts.rows
    posterior = col("contexts") / col("count")
    disclosure = when(prior < 1, 1 - log(posterior) / log(prior)).otherwise(0.0)
    pairs_with_counts = pairs.join(persist_to_storage(term_counts), "term")
    return pairs_with_counts.select(
        "entity", "term", "contexts", disclosure.alias("disclosure")
    )


def _count_texts_by_term(texts: DataFrame, text_counts: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct texts with each ``term``, given ``text_counts`` (key, count).

    Each of a text's n duplicates has weight 1 / n, which avoids a shuffle to deduplicate the texts.
    """
    joined, count_col = join_by_text_digest(texts, text_counts.filter("count > 1"))
    weighted_texts = joined.select(
        "text", (1 / coalesce(count_col, lit(1))).alias("vote")
    )
    weighted_terms = weighted_texts.select(
        "vote", explode(_extract_terms("text")).alias("term")
    )
    return weighted_terms.groupBy("term").agg(rint(F.sum("vote")).alias("count"))


def _extract_terms(text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _find_matches(texts: DataFrame, pattern: str, context_chars: int = 0) -> DataFrame:
    """Return one row per match with its ``value``, offsets and ``context``; keys must be unique.

    Offsets are running sums of the lengths of the matches and the gaps between them.
    """
    passthrough_cols = texts.drop("text").columns
    split_texts = texts.select(
        *passthrough_cols,
        regexp_extract_all("text", lit(pattern), 0).alias("value"),
        split("text", pattern).alias("gaps"),
    )
    adjacent_gaps = alias_columns(
        before="slice(gaps, 1, size(value))", after="slice(gaps, 2, size(value))"
    )
    matches = split_texts.select(
        *passthrough_cols, posexplode(arrays_zip("value", *adjacent_gaps))
    )
    matches = matches.select(*passthrough_cols, "pos", "col.*")

    def drop_partial_term(context: Column, edge_pattern: str) -> Column:
        """Drop a term that crosses the window edge, detected using one extra context character."""
        return when(
            length(context) > context_chars, regexp_replace(context, edge_pattern, "")
        ).otherwise(context)

    left_context = drop_partial_term(
        right("before", lit(context_chars + 1)), rf"\A{_TERM_PATTERN}"
    )
    right_context = drop_partial_term(
        left("after", lit(context_chars + 1)), rf"{_TERM_PATTERN}\z"
    )
    with_lengths = matches.select(
        *passthrough_cols,
        "pos",
        "value",
        _extract_terms(concat_ws(" ", left_context, right_context)).alias("context"),
        expr("length(before) + length(value) AS characters"),
        expr("octet_length(before) + octet_length(value) AS bytes"),
    )
    running_window = (
        Window.partitionBy("key")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = {
        "end": F.sum("characters").over(running_window),
        "last_byte": F.sum("bytes").over(running_window),
    }
    starts = alias_columns(
        start="end - length(value)", first_byte="last_byte - octet_length(value)"
    )
    return with_lengths.withColumns(ends).select(
        *passthrough_cols, "value", "context", *starts, *ends
    )


def _passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of a number with at most 19 digits."""
    padded = lpad(digits, 19, "0")
    doubled = translate(padded, "0123456789", "0246813579")

    def add_digit(acc: Column, position: Column) -> Column:
        digit = substring(
            when(position % 2 == 0, doubled).otherwise(padded), position, 1
        )
        return acc + digit.cast("int")

    return aggregate(sequence(lit(1), lit(19)), lit(0), add_digit) % 10 == 0


def _build_term_edits(
    texts: DataFrame, risky_terms: DataFrame, remove_threshold: float
) -> DataFrame:
    """Return every occurrence of ``risky_terms`` (key, term, disclosure) with its replacement."""
    risky_keys = risky_terms.select("key", lit(True).alias("is_risky")).distinct()
    joined, is_risky_col = join_by_text_digest(texts, risky_keys)
    affected_texts = (
        joined.filter(col(is_risky_col))
        .select("text")
        .distinct()
        .withColumn("key", text_digest())
    )
    terms = _find_matches(affected_texts, _TERM_PATTERN).withColumn(
        "term", lower("value")
    )
    occurrences = terms.join(risky_terms, ["key", "term"])
    replacement = (
        when(col("disclosure") >= remove_threshold, "")
        .when(col("value").rlike(r"^\p{N}"), "[NUMBER]")
        .when(col("value").rlike(r"^\p{Lu}"), "[PROPER_NOUN]")
        .otherwise("[WORD]")
    )
    return occurrences.select(
        "key",
        lit("term").alias("kind"),
        *_SPAN_COLUMNS,
        replacement.alias("substitute"),
    )


def _group_edits_by_text(edits: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Collect each text's edits in order; ``covered`` is the maximum end byte of earlier edits."""
    ranked = edits.withColumn("rank", array_position(lit(list(kinds)), col("kind")))
    window = Window.partitionBy("key").orderBy("start", "rank")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_coverage = ranked.withColumn(
        "covered", coalesce(F.max("last_byte").over(preceding_window), lit(0))
    )
    edit = struct("start", "rank", "kind", *_SPAN_COLUMNS[1:], "covered", "substitute")
    required_edits = with_coverage.filter("kind <> 'term' OR last_byte > covered")
    return required_edits.groupBy("key").agg(
        sort_array(collect_list(edit)).alias("edits")
    )


def _apply_edits(edits: Column) -> Column:
    """Apply the edits to the ``text`` column, using byte offsets for constant-time seeks."""

    def rewrite_text(text_bytes: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            size = (end - start).cast("int")
            return substring(text_bytes, start.cast("int") + 1, size).cast("string")

        def render_edit(edit: Column) -> Column:
            fragment = concat(
                slice_bytes(edit["covered"], edit["first_byte"]), edit["substitute"]
            )
            return when(edit["first_byte"] >= edit["covered"], fragment)

        tail = slice_bytes(array_max(edits["last_byte"]), length(text_bytes))
        return concat(array_join(transform(edits, render_edit), ""), tail)

    # Wrap the bytes in a one-element array so that the text is cast once, not once per edit.
    return transform(array(col("text").cast("binary")), rewrite_text)[0]
