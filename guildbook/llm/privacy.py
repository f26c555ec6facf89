"""Information-theoretic PII sanitisation using only built-in Spark functions.

Masking an address is not enough if it can be inferred from its context. Following Sánchez and Batet (2016), a protected
entity c has information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c, t) / (p(c) p(t)).
Both are estimated from the whole corpus. A term that reaches the disclosure threshold is generalised, or removed if its
generalisation also reaches the threshold.

Entities are the identifiers detected by ``identifiers``, plus any names the caller protects. Only documents that
contain an entity are shuffled; the rest contribute their term counts and pass through unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    inline,
    inline_outer,
    isnull,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from guildbook.llm.corpus import doc_id, let, text_or_empty
from guildbook.llm.identifiers import (
    IDENTIFIER_TYPES,
    LETTER,
    code_points,
    excerpt,
    has_identifier,
    identifiers_in,
    find_matches,
    named_entities,
)
from guildbook.operators.joins import skew_aware_join
from guildbook.operators.ordering import top_per_key
from guildbook.parallelism import get_shuffle_partitions, ensure_min_partitions
from guildbook.sources.scratch import stage

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = f"{LETTER}++"
_TRUNCATED_TERM_PATTERN = rf"\A{_TERM_PATTERN}|(?<!{LETTER}){_TERM_PATTERN}\z"
# Maximum candidate terms per document for filtering its words with an array lookup; above this, a join is used.
_MAX_CANDIDATES = 100
_ROUNDING_TOLERANCE = 1e-9


def first_letters(term: Column) -> Column:
    """Generalise a term to its first two characters, as when masking a name or postcode: ``velmora`` to ``ve*``."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for sanitising terms that disclose at least a ``threshold`` fraction of an entity's information content.

    Terms are lowercased runs of letters and digits. A term co-occurs with an entity if it appears within ``reach``
    characters of it, and must do so in at least ``min_texts`` distinct texts. The default of 1 is conservative: it
    catches a name that only appears next to its address, at the cost of a few false positives on rare words.
    ``generalise`` maps a term to a broader value, which must not itself be a valid term.
    """

    threshold: float = 0.9
    reach: int = 60
    min_texts: int = 1
    generalise: Callable[[Column], Column] = first_letters


def sanitise(
    docs: DataFrame,
    config: DisclosureConfig = DisclosureConfig(),
    protected: Sequence[str] = (),
) -> DataFrame:
    """Redact PII and return ``doc_id``, the replaced ``spans``, and ``sanitised_text`` for each row.

    Spans have ``start``, ``end``, ``kind`` and ``replacement``, and are sorted by start. Each identifier produces a
    span of its own kind, and each ``protected`` name an ``entity`` span. In a document that contains an entity, every
    occurrence of a term that discloses it produces a ``generalised`` or ``removed`` span, regardless of distance.

    Null text is treated as empty, and long text is searched in full. Rows with a null or duplicate id are treated as
    separate documents, but duplicate texts count once towards ``min_texts``. Other columns are ignored, and empty input
    returns no rows.
    """
    identifier_types = (
        (*IDENTIFIER_TYPES, named_entities(protected))
        if protected
        else IDENTIFIER_TYPES
    )
    texts = ensure_min_partitions(docs.select(doc_id(), text_or_empty().alias("text")))
    has_pii = has_identifier(col("text"), identifier_types)
    identifiers = identifiers_in(col("text"), identifier_types)
    pii_docs = stage(
        texts.filter(has_pii).withColumns(
            {"row": monotonically_increasing_id(), "found": identifiers}
        )
    )
    disclosing_terms = stage(_find_disclosing_terms(texts, pii_docs, config))
    spans = _spans_by_row(
        pii_docs, _find_disclosing_spans(pii_docs, disclosing_terms, config)
    )
    sanitised_docs = pii_docs.join(spans.hint("merge"), "row").select(
        "doc_id", "spans", _sanitised_text().alias("sanitised_text")
    )
    unchanged_docs = texts.filter(~has_pii).select(
        "doc_id", array().cast(spans.schema["spans"].dataType), "text"
    )
    return sanitised_docs.union(unchanged_docs)


def _find_disclosing_terms(
    texts: DataFrame, pii_docs: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return (``entity``, ``term``) pairs, including generalisations, where ``disclosed`` reaches the threshold."""
    n_docs = float(texts.count())
    entity_counts = stage(
        _entities_by_row(pii_docs).groupBy("entity").agg(count("*").alias("n_entity"))
    )
    pair_counts = stage(_count_cooccurrences(pii_docs, config))
    term_counts = stage(_candidate_terms(texts, pair_counts, n_docs, config))
    counts = stage(
        skew_aware_join(pair_counts, term_counts, "term", spread_by="entity")
    )
    counts = skew_aware_join(counts, entity_counts, "entity", spread_by="term")

    information_content = log(n_docs / col("n_entity"))
    pmi = log(col("n_both") / col("n_term")) + information_content
    scored = counts.select(
        "entity", "term", try_divide(pmi, information_content).alias("disclosed")
    )
    return scored.filter(col("disclosed") >= config.threshold)


def _candidate_terms(
    texts: DataFrame, pair_counts: DataFrame, n_docs: float, config: DisclosureConfig
) -> DataFrame:
    """Return the document frequency (``n_term``) of each ``term`` that could disclose an entity.

    The disclosed fraction is 1 + log(n_both / n_term) / IC, and IC is at most log(n_docs). This bound prunes terms
    that never co-occur with an entity, or do so in too small a fraction of their documents.
    """
    terms = texts.select(explode(_extract_terms(col("text"), config)).alias("term"))
    counts = (
        terms.selectExpr("term", "1L AS n_term", "0L AS n_both")
        .union(pair_counts.selectExpr("term", "0L", "n_both"))
        .groupBy("term")
        .agg(F.sum("n_term").alias("n_term"), F.max("n_both").alias("most_both"))
    )
    min_log_ratio = (min(config.threshold, 1) - 1) * log(
        lit(n_docs)
    ) - _ROUNDING_TOLERANCE
    return counts.filter(log("most_both") - log("n_term") >= min_log_ratio).drop(
        "most_both"
    )


def _count_cooccurrences(pii_docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Count the documents (``n_both``) in which each ``term`` appears in the context window of an ``entity``."""

    def extract_contexts(characters: Column) -> Column:
        def extract_context(identifier: Column) -> Column:
            # Take one extra character on each side to detect terms truncated by the context window.
            context = excerpt(
                characters,
                identifier["start"] - config.reach,
                identifier["end"] + config.reach + 2,
            )
            terms = _extract_terms(
                regexp_replace(context, _TRUNCATED_TERM_PATTERN, ""), config
            )
            return struct(
                _normalize_entity(identifier).alias("entity"), terms.alias("terms")
            )

        return transform("found", extract_context)

    padded = code_points(concat(lit(" "), "text", lit(" ")))
    doc_contexts = pii_docs.select(
        "row",
        xxhash64("text").alias("content"),
        let(padded, extract_contexts).alias("mentions"),
    )
    # Use inline_outer: with inline, Spark would recompute the contexts to filter out empty arrays.
    mentions = doc_contexts.select("row", "content", inline_outer("mentions"))
    # Repartition by row before exploding the terms, so the resulting pairs are deduplicated without a shuffle.
    mentions = mentions.repartition(get_shuffle_partitions(pii_docs), "row")
    cooccurrences = mentions.select(
        "row", "content", "entity", explode("terms").alias("term")
    ).distinct()
    n_texts = count_distinct("content") if config.min_texts > 1 else lit(1)
    pair_counts = cooccurrences.groupBy("entity", "term").agg(
        count("*").alias("n_both"), n_texts.alias("n")
    )
    return pair_counts.filter(col("n") >= config.min_texts).drop("n")


def _extract_terms(text: Column, config: DisclosureConfig) -> Column:
    """Return the distinct terms in ``text`` and their distinct generalisations."""
    raw_terms = array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
    lowercase_terms = array_distinct(transform(raw_terms, lambda term: lower(term)))
    return let(
        lowercase_terms,
        lambda terms: concat(
            terms, array_distinct(transform(terms, config.generalise))
        ),
    )


def _normalize_entity(found: Column) -> Column:
    """Return a canonical entity key for an identifier, ignoring its formatting and case."""
    is_number = found["kind"].isin("card", "phone")
    canonical_value = when(
        is_number, regexp_replace(found["value"], "[^0-9]", "")
    ).otherwise(lower(found["value"]))
    return concat_ws(":", found["kind"], canonical_value)


def _entities_by_row(pii_docs: DataFrame) -> DataFrame:
    return pii_docs.select(
        "row",
        explode(array_distinct(transform("found", _normalize_entity))).alias("entity"),
    )


def _find_disclosing_spans(
    pii_docs: DataFrame, disclosing_terms: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return a span for each occurrence of a term that discloses an entity in the same document."""
    capped_terms = top_per_key(
        disclosing_terms.select("entity", "term"),
        ["entity"],
        ["term"],
        _MAX_CANDIDATES + 1,
    )
    terms_by_entity = stage(
        capped_terms.groupBy("entity").agg(collect_list("term").alias("terms"))
    )
    doc_entity_terms = stage(
        skew_aware_join(
            _entities_by_row(pii_docs), terms_by_entity, "entity", spread_by="row"
        )
    )
    # A truncated list always exceeds the limit, so its documents get a null candidate list and skip the pre-filter.
    terms = flatten(collect_list("terms"))
    candidates = doc_entity_terms.groupBy("row").agg(
        when(size(terms) <= _MAX_CANDIDATES, terms).alias("suspects")
    )
    term_positions = stage(
        pii_docs.join(candidates.hint("merge"), "row")
        .select("row", "suspects", inline(find_matches(col("text"), _TERM_PATTERN)))
        .filter(isnull("suspects") | array_contains("suspects", lower("value")))
        .groupBy("row", lower("value").alias("term"))
        .agg(collect_list(struct("start", "end")).alias("places"))
    )
    disclosure_lookup = disclosing_terms.select(
        struct("entity", "term").alias("pair"), lit(True).alias("broader_discloses")
    )
    generalised_key = struct("entity", config.generalise(col("term")).alias("term"))
    flagged_terms = stage(
        skew_aware_join(
            disclosing_terms.withColumn("pair", generalised_key),
            disclosure_lookup,
            "pair",
            "left",
            spread_by="term",
        ).drop("pair")
    )

    matched_terms = skew_aware_join(
        term_positions.select("row", "term"), flagged_terms, "term", spread_by="row"
    ).join(doc_entity_terms, ["row", "entity"])
    removal_flags = matched_terms.groupBy("row", "term").agg(
        bool_or("broader_discloses").alias("remove")
    )
    return term_positions.join(removal_flags, ["row", "term"]).select(
        "row",
        inline("places"),
        when(col("remove"), REMOVED).otherwise(GENERALISED).alias("kind"),
        when(col("remove"), "[REMOVED]")
        .otherwise(config.generalise(col("term")))
        .alias("replacement"),
    )


def _spans_by_row(pii_docs: DataFrame, term_spans: DataFrame) -> DataFrame:
    """Return each row's sorted ``spans``, excluding terms inside an identifier, and the ``edits`` to apply to its text.

    Each edit copies the text from the end of the preceding spans to its own start, then appends its replacement.
    """
    identifier_spans = pii_docs.select("row", inline("found")).selectExpr(
        "row", "start", "end", "kind", "concat('[', upper(kind), ']') AS replacement"
    )
    is_term = col("kind").isin(GENERALISED, REMOVED)
    span_window = Window.partitionBy("row").orderBy(
        "start", desc("end"), is_term, "kind"
    )
    max_previous_end = coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    spans = identifier_spans.unionByName(term_spans).withColumn(
        "reached", max_previous_end
    )
    filtered_spans = spans.filter(~is_term | (col("end") > col("reached")))
    edit = when(col("end") > col("reached"), struct("reached", "start", "replacement"))
    return filtered_spans.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end", "kind", "replacement"))).alias(
            "spans"
        ),
        sort_array(collect_list(edit)).alias("edits"),
        F.max("end").alias("last_end"),
    )


def _sanitised_text() -> Column:
    def rewrite_text(characters: Column) -> Column:
        def apply_edit(edit: Column) -> Column:
            return concat(
                excerpt(characters, edit["reached"], edit["start"]), edit["replacement"]
            )

        suffix = excerpt(characters, col("last_end"), size(characters))
        return concat(array_join(transform("edits", apply_edit), ""), suffix)

    return let(code_points(col("text")), rewrite_text)
