"""Parse assistant replies into an answer and suggested follow-up questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    length,
    split,
    transform,
    when,
)

from quaymart.functions.text import WHITE_SPACE, strip, strip_end
from quaymart.operators.sizing import ensure_parallelism

# The heading that precedes the follow-up questions, and the delimiters between them.
FOLLOWUP_MARKER = "**Câu hỏi tiếp theo có thể hỏi:**"
SEPARATORS = rf"\n|;|•|-{WHITE_SPACE}|(?<!\p{{Nd}})\p{{Nd}}++\.{WHITE_SPACE}"

MAX_FOLLOWUPS = 3
MIN_FOLLOWUP_LENGTH = 11


def split_followups(replies_df: DataFrame) -> DataFrame:
    """Split each reply into `answer` and up to `MAX_FOLLOWUPS` `followups`.

    If the marker is missing, the entire reply is the answer.
    """
    parts_df = ensure_parallelism(replies_df).withColumn(
        "parts", split("reply_text", rf"(?iu)\Q{FOLLOWUP_MARKER}\E", 2)
    )
    answer_text = get("parts", 0)
    followup_text = get("parts", 1)
    candidates = transform(
        split(strip(followup_text), SEPARATORS), lambda candidate: strip(candidate)
    )
    questions = F.filter(
        candidates, lambda candidate: length(candidate) >= MIN_FOLLOWUP_LENGTH
    )
    followups = transform(
        F.slice(questions, 1, MAX_FOLLOWUPS), lambda question: strip(question, "[\"']")
    )
    return parts_df.select(
        "reply_id",
        when(followup_text.isNull(), col("reply_text"))
        .otherwise(strip_end(answer_text))
        .alias("answer"),
        coalesce(followups, array()).alias("followups"),
    )
