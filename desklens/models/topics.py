"""Topic extraction for recurring problems in ticket descriptions.

Tickets are short and mostly boilerplate (greetings, requests for help, sign-offs), so clustering
the full text groups them by writing style rather than by problem. Topics are built from
*keywords* instead: recurring words that discriminate between categories.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    least,
    lit,
    log,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
)

from desklens.functions import measures, sla, text
from desklens.operators.filters import deduplicate_tickets, filter_not_null
from desklens.operators.joins import join_null_safe, lookup_join
from desklens.operators.ranking import top_n_per_group, aggregate_by_id
from desklens.sources.sized import SizedFrame, materialize

_MIN_WORD_TICKETS = 5
_MIN_DIVERGENCE = 0.3
_CHANCE_LOG_ODDS = 10
# Minimum share of a topic's tickets, and minimum lift, for a word to be typical of that topic.
_TYPICAL_SHARE = 0.2
_TYPICAL_LIFT = 3


def extract_topics(enriched: DataFrame, words_per_topic: int = 8) -> DataFrame:
    """Return each topic's name, typical words, main category, volume and breach rate.

    Each ticket is assigned to the topic of its highest-weighted keyword, regardless of context.
    The topic is named after the keyword, or after a bigram containing it if that bigram appears in
    most of the topic's tickets. Tickets without a keyword are grouped under a null ``topic``.
    """
    breached = sla.is_breached().alias("breached")
    documents = filter_not_null(enriched, "description")
    tickets = materialize(
        deduplicate_tickets(documents, "issue_category", breached, "description")
    )
    vocabulary = _build_vocabulary(tickets)
    assigned = _assign_topics(tickets.frame, vocabulary)

    # Append a null sentinel word to count words, bigrams and tickets per topic in a single pass.
    terms = array_append(
        array_union(text.tokenize("description"), _bigrams_containing("topic")), None
    )
    category = when(col("word").isNull(), col("issue_category")).alias("issue_category")
    counts = materialize(
        assigned.select(
            "topic", "issue_category", "breached", explode(terms).alias("word")
        )
        .groupBy("topic", "word", category)
        .agg(F.count("*").alias("uses"), count_if("breached").alias("breaches"))
    )
    topics = counts.view(
        lambda df: _aggregate_topics(df.where(col("word").isNull()), tickets.rows)
    )
    term_counts = filter_not_null(counts.frame, "topic", "word").select(
        "topic", "word", "uses"
    )
    term_counts = lookup_join(term_counts, topics, ["topic"])

    is_bigram = col("word").contains(" ")
    top_words = _top_topic_words(
        lookup_join(term_counts.where(~is_bigram), vocabulary, ["word"]),
        words_per_topic,
    )
    bigrams = term_counts.where(is_bigram & (2 * col("uses") > col("tickets")))
    bigrams = bigrams.where(
        ~arrays_overlap(split("word", " "), text.string_array(_stop_words()))
    )
    names = bigrams.groupBy("topic").agg(
        max_by("word", struct("uses", "word")).alias("name")
    )
    named_topics = join_null_safe(topics.frame, names, ["topic"], "left")
    return join_null_safe(named_topics, top_words, ["topic"], "left").select(
        coalesce("name", "topic").alias("topic"),
        "typical_words",
        *topics.frame.columns[1:],
    )


def _stop_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english")


def _bigrams_containing(word_col: str) -> Column:
    """Return the description's space-separated bigrams that contain the word in ``word_col``."""
    bigram_pattern = rf"(?<!\p{{L}})(?=({text.WORD_PATTERN} {text.WORD_PATTERN}))"
    bigrams = regexp_extract_all(lower("description"), lit(bigram_pattern), 1)
    prefix = concat(word_col, lit(" "))
    suffix = concat(lit(" "), word_col)
    return F.filter(
        bigrams, lambda bigram: bigram.startswith(prefix) | bigram.endswith(suffix)
    )


def _build_vocabulary(tickets: SizedFrame) -> SizedFrame:
    """Return each ``word`` with its document frequency (``all_uses``) and keyword ``weight``.

    Only keywords get a weight. A recurring word is a keyword if its category distribution differs
    from the overall one, measured by Kullback-Leibler divergence. With a single category, all
    recurring words qualify. Stop words are excluded.
    """
    share = (F.count("*") / tickets.rows).alias("share")
    shares = materialize(tickets.frame.groupBy("issue_category").agg(share))
    word = explode(array_distinct(text.tokenize("description"))).alias("word")
    words = tickets.frame.select("issue_category", word).where(
        ~col("word").isin(_stop_words())
    )

    count, total = col("count"), F.sum("count")
    # Sampling noise inflates the divergence of rare words, so subtract a correction for it.
    correction = (F.count("*") + _CHANCE_LOG_ODDS) / total
    divergence = (
        F.sum(count * log(count / col("share"))) / total - log(total) - correction
    )
    if shares.rows == 1:
        divergence = lit(1.0)
    is_keyword = (total >= _MIN_WORD_TICKETS) & (divergence >= _MIN_DIVERGENCE)
    weight = when(is_keyword, F.round(total * divergence * divergence, 3))
    return materialize(
        lookup_join(
            words.groupBy("word", "issue_category").count(), shares, ["issue_category"]
        )
        .groupBy("word")
        .agg(total.alias("all_uses"), weight.alias("weight"))
    )


def _assign_topics(tickets: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Add a ``topic`` column with each ticket's highest-weighted keyword."""
    keywords = vocabulary.view(lambda df: filter_not_null(df, "weight"))
    words = tickets.select(
        "ticket_id", explode(text.tokenize("description")).alias("word")
    )
    matches = lookup_join(words, keywords, ["word"], row_counts="all_uses")
    topic = min_by("word", struct(-col("weight"), "word")).alias("topic")
    return tickets.join(
        aggregate_by_id(matches, "ticket_id", topic), "ticket_id", "left"
    )


def _aggregate_topics(category_counts: DataFrame, total_tickets: int) -> DataFrame:
    ticket_count = F.sum("uses")
    breach_count = F.sum("breaches")
    return category_counts.groupBy("topic").agg(
        max_by("issue_category", struct("uses", "issue_category")).alias(
            "main_category"
        ),
        ticket_count.alias("tickets"),
        measures.percent(ticket_count, lit(total_tickets)).alias("share_pct"),
        breach_count.alias("sla_breaches"),
        measures.percent(breach_count, ticket_count).alias("breach_rate"),
    )


def _top_topic_words(word_counts: DataFrame, words_per_topic: int) -> DataFrame:
    """Return each topic's typical words as a comma-separated string, most topic-specific first."""
    exclusive_pct = measures.percent("uses", "all_uses")
    candidates = word_counts.where(
        (col("uses") >= _TYPICAL_SHARE * col("tickets"))
        & (exclusive_pct >= least(_TYPICAL_LIFT * col("share_pct"), lit(90)))
    )
    top_words = top_n_per_group(
        candidates, ["topic"], [exclusive_pct.desc(), "word"], words_per_topic
    )
    sorted_words = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy("topic").agg(
        concat_ws(", ", sorted_words).alias("typical_words")
    )
