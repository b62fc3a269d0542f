"""Independent steps run concurrently."""

import threading

from stallwatch.ml import evaluation
from stallwatch.plans.workspace import Workspace
from stallwatch.queries.modelling import compare_and_select_model


def patch_steps_with_barrier(monkeypatch, *step_names):
    """Replace workspace steps with stubs that block until all have started, then return their step name."""
    barrier = threading.Barrier(len(step_names), timeout=20)

    def make_blocking_step(name):
        def step(_):
            barrier.wait()
            return name

        return step

    for name in step_names:
        monkeypatch.setattr(Workspace, name, make_blocking_step(name))


def test_candidate_models_are_trained_concurrently(spark, tmp_path, monkeypatch):
    patch_steps_with_barrier(monkeypatch, "forest", "network")
    monkeypatch.setattr(
        "stallwatch.plans.modelling.select_model", lambda _, models, *paths: models
    )
    assert compare_and_select_model(spark, tmp_path) == {
        evaluation.FOREST: "forest",
        evaluation.NETWORK: "network",
    }
