"""Removing repeated passages with overlapping windows of three pieces of text.

A short line is one piece. A longer one is cut after 12 to 17 words: at the end of a
sentence, else after a word that its last letter picks, else after the 17th. The cuts
depend on the words only, so the same line has the same pieces everywhere, and a
passage of more than 50 words has at least three even if it fills a single line. Every
three neighbouring pieces form a window, and a text of one or two pieces forms one with
marks for its start and end. A window that occurs more than once in the corpus stays at
its first place, by document id and position, and is removed at all later ones: the
pieces that later windows cover are merged into runs and cut out.

Defined results: pieces are compared without white space at their ends; windows of blank
lines only don't count; a text of one or two pieces goes only if a whole earlier text is
the same; a null text and a row with a null id stay as they are; a document whose pieces
all came before becomes empty; a passage that repeats within itself keeps its first three
pieces; what is left of different lines stays on different lines; a passage that begins
amid a line is found from where its cuts meet those of the other place; rows with equal
ids are one document and lose the same pieces; columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.frequent_keys import join_counted
from spindle.session import new_work_dir

#: Pieces in a window.
PIECES = 3
#: White space within a line, and a word with the white space after it. Scripts without spaces count by letter.
SPACE = r"[ \t\x0B\f\r]"
WORD = rf"(?:[!-\u0DFF\u1E00-\u206F]++|\S){SPACE}*+"
#: Last characters of a sentence, and of the words after which longer sentences are cut.
SENTENCE_END = r"[.!?\u2026\u3002\uFF01\uFF1F]"
CUT_AFTER = r"[\p{P}aeiou\u0430-\u0438\u4E00-\u5BFF]"
ENDS = "|".join(rf"(?:{WORD}){{0,5}}?(?<={end}{SPACE}{{0,2}})" for end in (SENTENCE_END, CUT_AFTER))
WORDS = rf"(?:{WORD}){{12}}+(?:{ENDS}|(?:{WORD}){{0,5}}+)|(?:{WORD}){{1,11}}+"
#: A piece holds the line feed before it.
PIECE = rf"\n{SPACE}*+(?:{WORDS})?|{WORDS}"


def _pieces(text_col: str) -> Column:
    """The pieces of a text that is taken to start with a line feed; joined they give it back."""
    return F.regexp_extract_all(F.concat(F.lit("\n"), F.col(text_col)), F.lit(PIECE), F.lit(0))


def _windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each (id, piece) with two 64-bit hashes of the window that starts there."""
    pieces = F.transform(_pieces(text_col), lambda piece: F.btrim(piece, F.lit(" \r\t\n")))
    hashes = F.transform(
        pieces, lambda piece: F.struct(F.xxhash64(piece).alias("a"), F.xxhash64(F.lit(1), piece).alias("b"), (piece == "").alias("blank"))
    )
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), hashes.alias("pieces"))
    mark = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(True).alias("blank")))
    marked = F.slice(F.concat(mark, "pieces", mark), 1, PIECES)
    rows = rows.select("id", F.when(F.size("pieces") < PIECES, marked).otherwise(F.col("pieces")).alias("pieces"))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("pieces") - PIECES),
        lambda at: F.struct(
            at.alias("at"),
            F.xxhash64(*(F.get("pieces", at + i)["a"] for i in range(PIECES))).alias("a"),
            F.xxhash64(*(F.get("pieces", at + i)["b"] for i in range(PIECES))).alias("b"),
            (F.get("pieces", at)["blank"] & F.get("pieces", at + 1)["blank"] & F.get("pieces", at + 2)["blank"]).alias("blank"),
        ),
    )
    # No list of windows is empty; the outer form spares a filter that would cut the texts a second time.
    return rows.select("id", F.inline_outer(windows)).where(~F.col("blank")).drop("blank")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of pieces that later occurrences cover: ``id``, first piece and the piece after the last.

    The windows are written to the checkpoint folder first, so that texts are cut once. The
    occurrences of a very frequent window are spread over all tasks.
    """
    spark = docs.sparkSession
    out = new_work_dir(spark, "repeated-windows")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{out}/{name}")

    windows = written(_windows(docs, id_col, text_col), "windows")
    first = windows.groupBy("a", "b").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
    repeated = written(first.where("n > 1"), "repeated")
    later = (
        join_counted(windows, repeated, ["a", "b"], windows.count())
        .where((F.col("id") != F.col("first.id")) | (F.col("at") != F.col("first.at")))
        .select(
            "id",
            # Pieces of the first occurrence stay where a later one overlaps it.
            F.when(F.col("id") == F.col("first.id"), F.greatest("at", F.col("first.at") + PIECES)).otherwise(F.col("at")).alias("start"),
            (F.col("at") + PIECES).alias("end"),
        )
    )
    ordered = Window.partitionBy("id").orderBy("end", "start")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)
    runs = later.withColumn("reached", reached).withColumn("run", F.sum(opens).over(ordered))
    return runs.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with repeated passages cut from the text, and ``removed_lines``, the number of lines that went whole."""
    runs = repeated_runs(docs, id_col, text_col)
    cuts = runs.groupBy(F.col("id").alias("cut lines id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cut lines"))
    # Cuts grow with the corpus, so they are matched by a shuffle at every size.
    joined = docs.join(cuts.hint("merge"), F.col(id_col) == F.col("cut lines id"), "left")
    cut = F.col("cut lines")

    def between(pieces: Column, start: Column, end: Column) -> Column:
        return F.array_join(F.slice(pieces, start + 1, F.greatest(end - start, F.lit(0))), "")

    def kept(pieces: Column) -> Column:
        """The text before the first cut and after each one, on a new line if the cut held a line's start."""

        def after(i: Column) -> Column:
            run = F.get(cut, i)
            rest = between(pieces, run["end"], F.coalesce(F.get(cut, i + 1)["start"], F.size(pieces)))
            broken = between(pieces, run["start"], run["end"]).contains("\n") & (rest != "") & ~rest.startswith("\n")
            return F.concat(F.when(broken, "\n").otherwise(""), rest)

        rests = F.transform(F.sequence(F.lit(0), F.size(cut) - 1), after)
        return F.concat(between(pieces, F.lit(0), F.get(cut, F.lit(0))["start"]), F.array_join(rests, ""))

    # A one-element array holds the pieces, so that they are cut once for each text.
    left = F.when(cut.isNotNull(), F.get(F.transform(F.array(_pieces(text_col)), kept), F.lit(0)))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]
    found = joined.select(*columns, left.alias("left of text"))
    lines = F.regexp_count(F.col(text_col), F.lit("\n")) + 1 - F.regexp_count("left of text", F.lit("\n"))
    text = F.coalesce(F.substr("left of text", F.lit(2)), F.col(text_col))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]
    return found.select(*columns, F.coalesce(lines, F.lit(0)).cast("long").alias("removed_lines"))
