"""Queries that run each corpus operator on a full table in a data directory and summarize the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from sessionlens.llm import (
    decontamination,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from sessionlens.llm.bpe.codec import round_trip
from sessionlens.llm.bpe.vocabulary import load_vocabulary
from sessionlens.llm.chat import Template, format_conversations
from sessionlens.llm.collocations import mine_collocations
from sessionlens.llm.columns import WORD, or_empty
from sessionlens.llm.hard_negatives import mine_hard_negatives
from sessionlens.llm.reply_trees import chain_replies, turns_as_messages
from sessionlens.llm.shard_files import Shards, folder_as_shards
from sessionlens.llm.tables import read_corpus
from sessionlens.llm.warc.archive import Archive
from sessionlens.plans.reuse import materialize
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.tables import table_path

SHARDS = 40
HOLD_OUT_EVERY = 5
ANCHOR_EVERY = 50
TOKENIZER_FILE = "byte_bpe_50k.json"
# Three weight schedules with means 3, 1 and 2: the first source group ramps down while the other two ramp up.
CURRICULUM = (
    [(0, 4), (0.5, 3), (1, 2)],
    [(0, 0.5), (0.5, 1), (1, 1.5)],
    [(0, 1.5), (0.5, 2), (1, 2.5)],
)


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite ``documents`` as 40 equal-sized shards and read back each document's shard and slot."""
    resharded_df = reshard_evenly(
        folder_as_shards(spark, table_path(data_dir, "documents")), output_dir
    )
    return resharded_df.select(
        "doc_id",
        sharding.row_size().alias("size"),
        crc32(or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def reshard_evenly(shards: Shards, output_dir: str | None = None) -> DataFrame:
    return sharding.reshard(
        shards,
        SHARDS,
        output_dir or new_shared_path(shards.rows.sparkSession, "shards"),
    ).rows


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, first training position and source target under the curriculum."""
    documents = read_corpus(spark, data_dir, "documents")
    positions_df = materialize(
        mixing.assign_positions(
            documents, mixing.round_robin_schedules(documents, CURRICULUM)
        )
    )
    columns = ["doc_id", "size", "source_size", "target"]
    sampled_df = (
        materialize(mixing.in_training_order(positions_df))
        .groupBy(*columns, "source", "offset")
        .agg(F.sum("size").alias("taken"), F.min("position").alias("first_position"))
        .drop("source", "offset")
    )
    unsampled_df = positions_df.filter(size("positions") == 0).select(
        *columns, lit(0).alias("taken")
    )
    return sampled_df.unionByName(unsampled_df, allowMissingColumns=True)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a hash of the remaining words."""
    deduplicated_df = substrings.remove_repeats(
        read_corpus(spark, data_dir, "documents")
    )
    retained_text = array_join(regexp_extract_all(or_empty("text"), lit(WORD), 0), " ")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(retained_text, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a hash of those matches, and all findings as ``kind:start:end``.

    Rule spans cover the full match, so the span of an assignment includes the variable name.
    """
    documents = read_corpus(spark, data_dir, "documents")
    models = secret_scan.train(secret_scan.label_samples(documents))
    scanned_df = secret_scan.find_secrets(documents, models, whole_matches=True)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in secret_scan.RULES]
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, whose labels all models reserve for evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLD_OUT_EVERY == 0, lit(False)
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, excluding the holdout set. Non-toxic labels are only used to estimate the prior.

    Each near-duplicate group counts once in both the prior and the samples, and is toxic if any member is labelled so.
    """
    config = toxicity.TrainingConfig()
    train_df = documents.filter(~is_held_out())
    ids_df = materialize(
        train_df.select(
            "doc_id",
            toxicity.text_id().alias("text_id"),
            toxicity.near_duplicate_group_id(),
        )
    )
    labelled_df = materialize(
        ids_df.join(
            labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("is_toxic")),
            "doc_id",
        )
    )
    group_labels_df = labelled_df.groupBy("family").agg(
        bool_or("is_toxic").alias("is_toxic")
    )

    def sample_documents(df: DataFrame, max_rows: int) -> DataFrame:
        sampled_ids_df = broadcast(
            toxicity.sample_near_duplicate_groups(df, max_rows, config.seed)
        )
        return train_df.select(toxicity.text_id().alias("doc_id"), "text").join(
            sampled_ids_df, "doc_id", "left_semi"
        )

    samples = sample_documents(
        labelled_df.filter("is_toxic"), config.max_toxic
    ), sample_documents(ids_df, config.max_unlabelled)
    return toxicity.train(
        *samples,
        toxicity.estimate_prior(group_labels_df, ids_df.select("family").distinct()),
        config,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        documents, toxicity_model(documents, read_corpus(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item and identify the matching item."""
    documents, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def chat_round_trip(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format linear conversations, parse them back, and hash the turns and the text selected by the loss mask."""
    messages = turns_as_messages(turns)
    formatted = col("formatted")
    parsed_df = format_conversations(
        messages, chain_replies(messages), template=template
    ).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        template.trained_text(formatted, col("loss_mask")).alias("trained"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, probability of being high quality, and whether it passes the filter."""
    documents, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = quality.score_quality(
        documents, quality.train(documents, labels.filter(~is_held_out()))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look up each URL in the index and summarize the fetched records."""
    pages = read_corpus(spark, data_dir, "pages")
    archive = Archive(spark, output_dir or new_shared_path(spark, "archive"))
    archive.write(pages)
    return archive.fetch(archive.find_urls(pages)).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language, with counts of the phrase (a), its parts (l, r) and all words (n)."""
    return mine_collocations(read_corpus(spark, data_dir, "documents")).selectExpr(
        "lang",
        "CAST(rank AS bigint) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "words AS n",
        "score",
    )


TOP_COLLOCATIONS_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM texts),
places AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS place FROM pieces),
counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM places, range(1, 5) sizes(size) WHERE place + size - 1 <= len(places.words) GROUP BY ALL),
candidates AS (FROM counts WHERE len(words) > 1 AND f >= 30),
cuts AS (
    SELECT c.lang, c.words, c.f AS a, l.f AS l, r.f AS r, (2000000 * c.f::HUGEINT // (l.f + r.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:k]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
inside AS (
    SELECT lang, words[place:place + size - 1] AS part, f
    FROM candidates, range(1, 4) places(place), range(2, 4) sizes(size)
    WHERE size < len(words) AND place + size - 1 <= len(words)),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts
    WHERE NOT EXISTS (FROM inside WHERE inside.lang = cuts.lang AND part = words AND 100 * f >= 80 * a))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def mine_anchor_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all rows, for anchors whose id is a multiple of ``ANCHOR_EVERY``."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_EVERY == 0)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded text."""
    vocabulary = load_vocabulary(TOKENIZER_FILE, tokenizer_dir)
    return round_trip(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )
