"""Build the analytics document: model quality, segment summaries and key insights."""

from collections.abc import Sequence
from typing import Any

from cohortkit.operators.reporting import SUMMARY_MEANS

Segment = dict[str, Any]


def build_analytics_document(
    summaries: Sequence[Segment], metrics: Sequence[Segment], model_info: dict[str, Any]
) -> dict[str, Any]:
    """Build the document from `segment_summary` rows enriched with catalogue details,
    and from `compute_insight_metrics` rows."""
    summaries = sorted(summaries, key=lambda summary: summary["segment_id"])
    names = {
        summary["segment_id"]: summary["segment_name"]
        or f"Segment {summary['segment_id']}"
        for summary in summaries
    }
    named_metrics = [
        {**row, "name": names[row["segment_id"]]}
        for row in sorted(metrics, key=lambda row: row["segment_id"])
    ]
    return {
        "total_customers": sum(summary["customers"] for summary in summaries),
        "num_segments": len(summaries),
        "model_info": model_info,
        "segments": [_segment_entry(summary) for summary in summaries],
        "key_insights": [
            insight_fn(named_metrics)
            for insight_fn in (
                _revenue_insight,
                _warning_insight,
                _behavior_insight,
                _opportunity_insight,
            )
            if named_metrics
        ],
    }


def _segment_entry(summary: Segment) -> Segment:
    fields = ("color", "icon", "description", "strategy", "percentage", *SUMMARY_MEANS)
    return {
        "id": summary["segment_id"],
        "name": summary["segment_name"],
        "count": summary["customers"],
        **{name: summary[name] for name in fields},
    }


def _build_insight(
    kind: str, segment: Segment, title: str, detail: str, *metric_names: str
) -> dict[str, Any]:
    return {
        "type": kind,
        "title": title,
        "detail": detail,
        "segment_id": segment["segment_id"],
        "figures": {name: segment[name] for name in metric_names},
    }


def _sort_by_spend(segments: Sequence[Segment]) -> list[Segment]:
    return sorted(segments, key=lambda segment: -segment["avg_spend"])


def _revenue_insight(segments: Sequence[Segment]) -> dict[str, Any]:
    ranked = _sort_by_spend(segments)
    top, bottom = ranked[0], ranked[-1]
    detail = (
        f"Their mean spend is ${top['avg_spend']:,.0f}; that of {bottom['name']},"
        f" the lowest, is ${bottom['avg_spend']:,.0f}."
    )
    if bottom["avg_spend"] > 0:
        detail += f" That is {top['spend_multiple']:.1f} times as much."
    title = f"{top['name']} bring the most revenue per customer"
    return _build_insight("revenue", top, title, detail, "avg_spend", "spend_multiple")


def _warning_insight(segments: Sequence[Segment]) -> dict[str, Any]:
    most_discounted = max(segments, key=lambda segment: segment["deal_share"] or 0)
    title = f"{most_discounted['name']} depend most on discounts"
    detail = f"Discounted purchases come to {most_discounted['deal_share'] or 0:.0%} of their purchases."
    return _build_insight("warning", most_discounted, title, detail, "deal_share")


def _behavior_insight(segments: Sequence[Segment]) -> dict[str, Any]:
    top = _sort_by_spend(segments)[0]
    title = (
        f"{top['name']} rank {top['web_visit_rank']} of {len(segments)} in web visits"
    )
    detail = f"The highest spenders visit the site {top['avg_web_visits']:.1f} times a month."
    return _build_insight(
        "behavior", top, title, detail, "avg_web_visits", "web_visit_rank"
    )


def _opportunity_insight(segments: Sequence[Segment]) -> dict[str, Any]:
    candidates = _sort_by_spend(segments)[1:] or segments
    most_active = max(candidates, key=lambda segment: segment["avg_web_visits"])
    title = f"{most_active['name']} are the easiest to grow online"
    detail = (
        f"They visit {most_active['avg_web_visits']:.1f} times a month"
        f" and spend ${most_active['avg_spend']:,.0f} on average."
    )
    return _build_insight(
        "opportunity", most_active, title, detail, "avg_web_visits", "avg_spend"
    )
