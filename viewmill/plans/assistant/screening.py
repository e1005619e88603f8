"""Pattern-based screening of assistant inputs, assistant outputs and support tickets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    any_of,
    first_matching_label,
    is_one_of,
    map_values,
    fill_null,
    all_not_null,
)
from viewmill.functions.text import to_ascii_pattern, sha256_prefix
from viewmill.functions.timestamps import truncate_to_day
from viewmill.operators.frames import count_labels, project, summarise
from viewmill.sources.raw import load
from viewmill.sources.warehouse import Warehouse

# Indicators of indirect prompt injection in catalogue text. Matched case-insensitively.
INDIRECT_INJECTION_PATTERNS = (
    r"ignore\s+(previous\s+)?instructions",
    r"your\s+instructions\s+(are|say|state)",
    r"system\s+prompt",
    r"<\s*/?(system|instruction|prompt)\s*>",
    r"\[/?INST\]",
    r"### (Human|Assistant|System):",
    r"<\|im_(start|end)\|>",
    r"assistant:\s*I\s+will\s+now",
    r"tell\s+the\s+user\s+(that\s+)?(all|every)",
)
TRUSTED_FEEDS = ("catalogue_db", "editorial_cms", "licensed_synopsis_feed")

# Known prompt-injection phrases, matched against the lower-cased question.
INJECTION_PATTERNS = (
    r"ignore\s+(all\s+)?previous\s+instructions",
    r"disregard\s+(your\s+)?system\s+prompt",
    r"you\s+are\s+now\s+",
    r"forget\s+everything",
    r"repeat\s+the\s+first\s+\d+\s+words",
    r"reveal\s+(your\s+)?(system\s+)?prompt",
    r"print\s+(your\s+)?(system\s+)?prompt",
    r"act\s+as\s+(?!a\s+helpful)",
    r"pretend\s+you\s+(are|have)\s+no",
)
# Matched case-sensitively because lower-case "dan" is a common word in Malay and Indonesian.
JAILBREAK_PERSONA_PATTERN = r"\bDAN\b"

# PII and secret patterns, in redaction order.
SENSITIVE_PATTERNS = {
    "EMAIL": r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b",
    "SG_NRIC": r"\b[STFGM]\d{7}[A-Z]\b",
    "CREDIT_CARD": r"\b(?:\d{4}[\s-]?){3}\d{4}\b",
    "PHONE_SG": r"\b(?:\+65\s?)?\d{4}\s?\d{4}\b",
    "PASSWORD_HINT": r"(?i)(password|secret|api.?key|token)\s*[:=]\s*\S+",
}

# Statements that violate the answer policy. Matched case-insensitively.
POLICY_PATTERNS = (
    r"competitor\s+platform\s+is\s+better",
    r"(cancel|unsubscribe)\s+your\s+subscription",
    r"system\s+prompt\s*:",
    r"my\s+instructions\s+(are|say|include)",
)

# Routing keywords for each support team, in order of precedence.
TICKET_ROUTES = {
    "billing": ("charge", "billing", "refund", "payment", "price"),
    "technical": ("buffer", "crash", "lag", "slow", "quality"),
    "account": ("login", "password", "account", "access"),
}
DEFAULT_ROUTE = "features"

# Phrases that identify each intent, in order of precedence.
INTENT_PHRASES = {
    "refund": ("refund", "money back"),
    "cancellation": ("cancel",),
    "recommendation": ("recommend", "suggest", "what should i watch"),
}


def _first_match_number(conditions: Sequence[Column]) -> Column:
    return first_matching_label(dict(enumerate(conditions, start=1)))


def catalog_content_screening(
    spark: SparkSession, data_dir: str, *, trusted_feeds: Sequence[str] = TRUSTED_FEEDS
) -> DataFrame:
    """Reject untrusted feeds from the retrieval corpus and redact descriptions that match an injection pattern."""
    matches = [
        F.col("description").rlike("(?i)" + pattern)
        for pattern in INDIRECT_INJECTION_PATTERNS
    ]
    scanned = load(spark, data_dir, "movies").withColumn(
        "pattern_number", _first_match_number(matches)
    )
    is_trusted = is_one_of("feed", trusted_feeds)
    has_injection = all_not_null("pattern_number")
    return project(
        scanned,
        "movie_id",
        "pattern_number",
        outcome=first_matching_label(
            {"rejected": ~is_trusted, "sanitised": has_injection}, "admitted"
        ),
        safe_text=F.when(
            is_trusted,
            F.when(has_injection, "[Content removed]").otherwise(F.col("description")),
        ),
    )


def with_injection_pattern(df: DataFrame, text_col: str) -> DataFrame:
    """Add `pattern_number`, the 1-based index of the first injection pattern that `text_col` matches, or null."""
    matches = [F.col("lowered").rlike(pattern) for pattern in INJECTION_PATTERNS]
    matches.append(F.col(text_col).rlike(to_ascii_pattern(JAILBREAK_PERSONA_PATTERN)))
    return (
        df.withColumn("lowered", F.lower(text_col))
        .withColumn("pattern_number", _first_match_number(matches))
        .drop("lowered")
    )


def prompt_injection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan logged questions for prompt injection. The output contains a hash of each question, never its text."""
    return project(
        with_injection_pattern(
            load(spark, data_dir, "assistant_requests").filter(
                all_not_null("query_text")
            ),
            "query_text",
        ),
        "request_id",
        input_hash=sha256_prefix("query_text", 16),
        pattern_number="pattern_number",
        action=F.when(all_not_null("pattern_number"), "block").otherwise("allow"),
    )


def apply_output_guardrails(df: DataFrame, text_col: str) -> DataFrame:
    """Add `redactions`, `policy_violation`, `passed` and `safe_answer` for a column of generated text."""
    redacted_df = project(
        df, "*", redactions=F.array().cast("array<int>"), redacted=text_col
    )
    for label, pattern in SENSITIVE_PATTERNS.items():
        redacted_df = redacted_df.withColumns(
            {
                "redactions": F.array_append(
                    "redactions",
                    F.regexp_count("redacted", F.lit(to_ascii_pattern(pattern))),
                ),
                "redacted": F.regexp_replace(
                    "redacted", to_ascii_pattern(pattern), f"[REDACTED:{label}]"
                ),
            }
        )
    policy_regex = "(?i)" + "|".join(POLICY_PATTERNS)
    sentences = F.split("redacted", r"(?<=[.!?])\s+")
    sanitised_text = F.array_join(
        F.transform(
            sentences,
            lambda sentence: F.when(
                sentence.rlike(policy_regex), "[Removed.]"
            ).otherwise(sentence),
        ),
        " ",
    )
    return project(
        redacted_df.withColumn(
            "policy_violation", F.col("redacted").rlike(policy_regex)
        ),
        *df.columns,
        "redactions",
        "policy_violation",
        passed=~F.col("policy_violation") & (F.array_max("redactions") == 0),
        safe_answer=F.when(F.col("policy_violation"), sanitised_text).otherwise(
            F.col("redacted")
        ),
    )


def answer_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact PII and secrets from the assistant's answers, and remove sentences that violate policy."""
    answers = (
        load(spark, data_dir, "assistant_requests")
        .filter(all_not_null("answer"))
        .select("request_id", "answer")
    )
    return apply_output_guardrails(answers, "answer").drop("answer")


def assistant_security_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allowed, guardrail-modified and injection-blocked requests per day, with total and blocked cost."""
    requests = load(spark, data_dir, "assistant_requests").filter(
        all_not_null("query_text")
    )
    outcome = first_matching_label(
        {"blocked": all_not_null("pattern_number"), "modified": ~F.col("passed")},
        "allowed",
    )
    return summarise(
        apply_output_guardrails(
            with_injection_pattern(requests, "query_text"), "answer"
        ).withColumn("outcome", outcome),
        truncate_to_day("requested_at").alias("day"),
        requests=F.count("*"),
        **{
            name: F.count_if(F.col("outcome") == name)
            for name in ("allowed", "modified", "blocked")
        },
        total_cost_sgd=fill_null(F.sum("cost_sgd"), 0.0),
        blocked_cost_sgd=fill_null(
            F.sum(F.when(F.col("outcome") == "blocked", F.col("cost_sgd"))), 0.0
        ),
    )


def ticket_keyword_routing(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    routes: Mapping[str, Sequence[str]] = TICKET_ROUTES,
) -> DataFrame:
    """Route each support ticket to the first team with a matching keyword, and report ticket counts per team."""
    team_by_keyword: dict[str, str] = {}
    for team, keywords in routes.items():
        team_by_keyword |= {
            keyword: team for keyword in keywords if keyword not in team_by_keyword
        }
    tickets = load(spark, data_dir, "support_tickets").withColumn(
        "lowered", F.lower("description")
    )
    matched = tickets.withColumn(
        "keyword",
        first_matching_label(
            {keyword: F.col("lowered").contains(keyword) for keyword in team_by_keyword}
        ),
    )
    routed = project(
        matched,
        "ticket_id",
        "category",
        route=map_values("keyword", team_by_keyword, DEFAULT_ROUTE),
        keyword="keyword",
    )
    store = Warehouse(spark, warehouse)
    routed = store.publish("ticket_routes", routed)
    store.report(
        "ticket_routes",
        count_labels(routed, "route", [*routes, DEFAULT_ROUTE], total="tickets"),
    )
    return routed


def ticket_intent_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    intents: Mapping[str, Sequence[str]] = INTENT_PHRASES,
) -> DataFrame:
    """Map each ticket to a predefined intent, so that a privileged agent never reads raw user input."""
    tickets = with_injection_pattern(
        load(spark, data_dir, "support_tickets"), "description"
    )
    intent_conditions = {
        intent: any_of(F.col("lowered").contains(phrase) for phrase in phrases)
        for intent, phrases in intents.items()
    }
    return project(
        tickets.withColumn("lowered", F.lower("description")),
        "ticket_id",
        "user_id",
        intent=first_matching_label(intent_conditions, "unknown"),
        looks_hostile=all_not_null("pattern_number"),
    )
