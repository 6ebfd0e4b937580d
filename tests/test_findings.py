"""Findings on the small tables: ordering, suppression and issue shapes."""

from __future__ import annotations

import hashlib

from loadlens.plans import jobs


def test_yellow_findings_come_first(spark, small_dir):
    rows = jobs.ordered_threshold_findings(spark, small_dir).collect()
    violations = jobs.threshold_violations(spark, small_dir).where("color in ('yellow', 'red')").count()
    assert len(rows) == violations
    by_run = {}
    for r in rows:
        by_run.setdefault((r.simulation, r.env, r.test_type, r.build_id), []).append(r)
    for items in by_run.values():
        positions = sorted(r.position for r in items)
        assert positions == list(range(1, len(items) + 1))
        yellow = [r.position for r in items if r.color == "yellow"]
        red = [r.position for r in items if r.color == "red"]
        assert not yellow or not red or max(yellow) < min(red)


def test_new_issues_are_unique_and_hashed(spark, small_dir):
    run_issues = jobs.new_run_issues(spark, small_dir).collect()
    keys = [(r.channel_id, r.issue_hash) for r in run_issues]
    assert len(keys) == len(set(keys))
    for r in run_issues:
        words = " performance degradation" if r.title.startswith("Performance") else " missed thresholds"
        assert r.issue_hash == hashlib.sha256((r.simulation + words).encode()).hexdigest()
    error_issues = jobs.new_error_issues(spark, small_dir).collect()
    keys = [(r.channel_id, r.issue_hash) for r in error_issues]
    assert len(keys) == len(set(keys))
    fingerprints = {(r.build_id, r.error_key): r.issue_hash for r in jobs.error_fingerprints(spark, small_dir).collect()}
    for r in error_issues:
        assert fingerprints[(r.build_id, r.error_key)] == r.issue_hash
        assert r.title.startswith(f"Functional error in test: {r.simulation}.")


def test_issue_bodies_follow_dialect(spark, small_dir):
    for r in jobs.error_issues(spark, small_dir).collect():
        assert (r.dialect == "html") == r.description.endswith(r.issue_hash)
        assert (r.dialect == "wiki") == r.description.startswith("* _request_ ")
        first = {"issue_tracker": [r.issue_hash, r.env], "work_items": ["Performance", "Error"], "engagement": []}
        assert r.labels[:2] == first[r.kind]
    docs = jobs.junit_documents(spark, small_dir).collect()
    assert docs and all(d.document.lstrip().startswith("<testsuites>") for d in docs)
