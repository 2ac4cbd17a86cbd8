"""Trust and distrust over links against the exact solution of their equations."""

import numpy as np
import pytest

from salescope.llm import url_trust


def test_scores_solve_the_walk_equations(spark):
    """Invented hosts with cycles, hosts that rules judge in part, and links to judged places."""
    rng = np.random.default_rng(3)
    count = 12
    linked = (rng.random((count, count)) < 0.25) & ~np.eye(count, dtype=bool)
    allowed, blocked = (np.where(linked & (rng.random(linked.shape) < 0.2), 0.5, 0.0) for _ in range(2))
    trust, distrust = np.zeros(count), np.zeros(count)
    trust[:3], distrust[2:5] = (1.0, 0.5, 0.25), (0.25, 1.0, 0.5)
    edges = spark.createDataFrame(
        [(f"h{i}", f"h{j}", float(allowed[i, j]), float(blocked[i, j])) for i, j in zip(*np.nonzero(linked))],
        "source string, target string, allowed double, blocked double")
    seeds = spark.createDataFrame([(f"h{i}", float(trust[i]), float(distrust[i])) for i in range(count)],
                                  "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in url_trust.propagate(edges, seeds).collect()}

    open_part = url_trust.DAMPING * (1 - trust - distrust)
    out_weight = (open_part / np.maximum(linked.sum(1), 1))[:, None] * linked
    in_weight = (open_part / np.maximum(linked.sum(0), 1))[:, None] * linked.T
    exact_trust = np.linalg.solve(np.eye(count) - in_weight, trust)
    exact_distrust = np.linalg.solve(np.eye(count) - out_weight * (1 - allowed - blocked),
                                     distrust + (out_weight * blocked).sum(1))
    for i in range(count):
        assert found.get(f"h{i}", (0.0, 0.0)) == pytest.approx((exact_trust[i], exact_distrust[i]), abs=2e-3)
