"""Text corpus preparation for language model training: filtering, deduplication, archiving and tokenization.

Operators take a DataFrame with the columns ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``. They process
whole texts of any length and return an empty result for empty input.
"""

from shardwake.llm.decision_list import DecisionList
from shardwake.llm.decontamination import drop_contaminated, find_contamination
from shardwake.llm.licenses import default_templates, scan_licenses
from shardwake.llm.line_dedup import remove_repeated_lines
from shardwake.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from shardwake.llm.quality import (
    drop_low_quality,
    judge_quality,
    learn_quality_rules,
    text_statistics,
)
from shardwake.llm.substring_dedup import remove_repeated_substrings
from shardwake.llm.token_counts import count_tokens
from shardwake.llm.unigram import (
    UnigramModel,
    decode_ids,
    encode_and_verify,
    encode_texts,
)
from shardwake.llm.url_filter import UrlRule, host_word_rule, judge_urls, site_rules
from shardwake.llm.warc import (
    find_archives,
    read_manifest,
    read_warc,
    resolve_revisits,
    write_warc,
)

__all__ = [
    "DecisionList",
    "UnigramModel",
    "UrlRule",
    "count_tokens",
    "decode_ids",
    "default_templates",
    "drop_contaminated",
    "drop_low_quality",
    "drop_near_duplicates",
    "encode_and_verify",
    "encode_texts",
    "find_archives",
    "find_contamination",
    "host_word_rule",
    "judge_quality",
    "judge_urls",
    "learn_quality_rules",
    "near_duplicate_classes",
    "read_manifest",
    "read_warc",
    "remove_repeated_lines",
    "remove_repeated_substrings",
    "resolve_revisits",
    "scan_licenses",
    "site_rules",
    "text_statistics",
    "write_warc",
]
