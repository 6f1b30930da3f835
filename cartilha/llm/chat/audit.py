"""Checksums and counts of formatted training conversations, for reconciliation against the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.chat.reply_trees import to_reply_chains, select_top_branches
from cartilha.llm.chat.template import ChatTemplate


def compute_formatted_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format linear conversations, parse them back, and return sizes and hashes of the turns and loss-mask text."""
    conversations = template.apply(select_top_branches(to_reply_chains(turns)))
    parsed = conversations.select(
        F.col("tree_id").alias("conv_id"),
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(
            template.under_mask(F.col("formatted"), F.col("loss_mask")), ""
        ).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
