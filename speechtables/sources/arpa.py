"""Parse, validate and write back-off language models in the ARPA text format, as DataFrames of numbered lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.functions.numbers import is_finite, coalesce_zero
from speechtables.functions.text import SENTENCE_END, SENTENCE_START
from speechtables.functions.timing import floor_to
from speechtables.operators.ordering import with_preceding_aggregates
from speechtables.operators.partitioning import lookup_join
from speechtables.sources.text_files import write_lines

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ENTRY_PATTERN = rf"\A{_NUMBER_PATTERN}\t[^\t]+(?:\t{_NUMBER_PATTERN})?\z"
_DECLARATION_PATTERN = r"\Angram ([0-9]+)=([0-9]+)\z"
_LAYOUT_PATTERN = r"\A(?:\s*|\\data\\|\\end\\|\\[0-9]+-grams:)\z"

_LINES_PER_BUCKET = 4096


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse entries into ``n``, ``ngram``, ``log10_prob`` and ``backoff``, dropping headers, markers and blank lines.

    Malformed lines get ``problem`` set to 'unparsable'. The n-gram order comes from the word count rather than
    the enclosing section, so each line can be parsed independently.
    """
    text = F.col("line_text")
    fields = F.split(text, "\t")
    ngram = F.get(fields, 1)
    log10_prob, backoff = (F.get(fields, index).try_cast("double") for index in (0, 2))
    words = F.split(ngram, " ")
    is_entry = (
        text.rlike(_ENTRY_PATTERN)
        & ~F.array_contains(words, "")
        & is_finite(log10_prob)
        & is_finite(coalesce_zero(backoff))
    )
    return lines.filter(
        ~text.rlike(_LAYOUT_PATTERN) & ~text.rlike(_DECLARATION_PATTERN)
    ).withColumns(
        {
            "n": F.size(words),
            "ngram": ngram,
            "log10_prob": log10_prob,
            "backoff": backoff,
            "problem": F.when(is_entry, None).otherwise("unparsable"),
        }
    )


def deduplicate_entries(parsed: DataFrame) -> DataFrame:
    """Keep the first valid entry per file and n-gram, with its occurrence count in ``n_lines``."""
    return (
        parsed.filter(F.col("problem").isNull())
        .groupBy("file_path", "ngram", "n")
        .agg(
            *(
                F.min_by(name, "line_no").alias(name)
                for name in ("log10_prob", "backoff")
            ),
            F.count("*").alias("n_lines"),
        )
    )


def check_orders(lines: DataFrame) -> DataFrame:
    """Compare declared, actual and distinct entry counts per file and order, and count n-grams with no context entry."""
    entries = deduplicate_entries(parse_lines(lines))
    context = F.left(
        "ngram", F.length("ngram") - F.length(F.substring_index("ngram", " ", -1)) - 1
    )
    # Pre-aggregate by context so that frequent words do not skew the join.
    contexts = entries.groupBy("file_path", "n", context.alias("ngram")).agg(
        F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_distinct")
    )
    is_orphan = (F.col("n") > 1) & F.col("context_lines").isNull()
    actual_counts = (
        contexts.join(
            entries.select(
                "file_path", "ngram", F.col("n_lines").alias("context_lines")
            ),
            ["file_path", "ngram"],
            "left",
        )
        .groupBy("file_path", "n")
        .agg(
            F.sum("n_lines").alias("n_entries"),
            F.sum("n_distinct").alias("n_distinct"),
            F.sum(F.when(is_orphan, F.col("n_distinct"))).alias("n_orphans"),
        )
    )
    order, count = (
        F.regexp_extract("line_text", _DECLARATION_PATTERN, group) for group in (1, 2)
    )
    declared_counts = (
        lines.withColumn("n", order.try_cast("int"))
        .filter(F.col("line_text").startswith("ngram ") & F.col("n").isNotNull())
        .groupBy("file_path", "n")
        .agg(F.min_by(count.try_cast("bigint"), "line_no").alias("n_declared"))
    )
    counts_match = F.col("n_declared").eqNullSafe(F.col("n_entries")) & (
        F.col("n_entries") == F.col("n_distinct")
    )
    return (
        declared_counts.join(actual_counts, ["file_path", "n"], "full")
        .fillna(0, ["n_entries", "n_distinct", "n_orphans"])
        .withColumn("is_sound", counts_match & (F.col("n_orphans") == 0))
    )


def add_end_token(lines: DataFrame) -> DataFrame:
    """Add an end-of-sentence unigram to each model that lacks one, copied from its start-of-sentence unigram.

    The declared unigram count is incremented, all other lines are unchanged, and each file is renumbered from 1.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    token = F.get(F.split(text, "\t"), 1)
    files_to_repair = (
        lines.filter(token.isin(SENTENCE_START, SENTENCE_END))
        .groupBy("file_path")
        .agg(
            F.min("line_no").alias("start_line"),
            F.bool_or(token == SENTENCE_END).alias("has_end"),
        )
        .filter(~F.col("has_end"))
    )
    bucketed = lines.withColumn("bucket", floor_to(line_no, _LINES_PER_BUCKET))
    numbered = with_preceding_aggregates(
        bucketed, ["file_path"], ["line_no"], count="n_before"
    )

    count = F.regexp_extract(text, r"\Angram 1=([0-9]+)\z", 1).try_cast(
        "decimal(37, 0)"
    )
    new_declaration = F.when(
        line_no < F.col("start_line"),
        F.concat(F.lit("ngram 1="), (count + 1).cast("string")),
    )
    end_line = F.regexp_replace(
        text, rf"\A([^\t]*\t){SENTENCE_START}", f"$1{SENTENCE_END}"
    )
    output_lines = F.when(
        line_no == F.col("start_line"), F.array(text, end_line)
    ).otherwise(F.array(F.coalesce(new_declaration, text)))
    line_offset = F.when(line_no > F.col("start_line"), 1).otherwise(F.col("place"))
    return (
        lookup_join(numbered, files_to_repair, ["file_path"], "left")
        .select("*", F.posexplode(output_lines).alias("place", "new_text"))
        .select("file_path", F.col("n_before") + 1 + line_offset, "new_text")
        .toDF("file_path", "line_no", "line_text")
    )


def write_model(
    entries: DataFrame, counts_by_order: Mapping[int, int], folder: str, file_name: str
) -> None:
    """Write ``entries`` (``n``, ``ngram``, ``log10_prob``, ``backoff``) and their counts as a single ARPA file."""

    def build_line(section: Column, ngram: Column, text: Column) -> Column:
        sort_key = F.struct(section.alias("section"), ngram.alias("ngram"))
        return F.struct(
            F.lit(file_name).alias("name"),
            sort_key.alias("line_no"),
            text.alias("line_text"),
        )

    layout = {
        0: "\n".join(
            [
                "\\data\\",
                *(f"ngram {n}={size}" for n, size in sorted(counts_by_order.items())),
            ]
        ),
        **{n: f"\n\\{n}-grams:" for n in counts_by_order},
        max(counts_by_order) + 1: "\n\\end\\",
    }
    headers = F.array(
        *(
            build_line(F.lit(section), F.lit(""), F.lit(text))
            for section, text in layout.items()
        )
    )
    fields = F.concat_ws(
        "\t",
        F.col("log10_prob").cast("string"),
        "ngram",
        F.col("backoff").cast("string"),
    )
    body = entries.select(
        build_line(F.col("n"), F.col("ngram"), fields).alias("line")
    ).select("line.*")
    write_lines(body.unionByName(entries.sparkSession.tvf.inline(headers)), folder)
