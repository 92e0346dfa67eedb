"""The declarative stage replay against a plain one-action-at-a-time replay."""

import pandas as pd
import pytest
from conftest import sf_dir

from hestia.plans import registry as r
from hestia.sources.tables import table_path

VALID = {"APPROVE", "REJECT", "REVIEW", "PROMOTE"}


def sequential_replay(versions: pd.DataFrame, actions: pd.DataFrame) -> dict:
    versions = versions.drop_duplicates(["model_name", "version"])
    stage = {(m, v): s for m, v, s in zip(versions.model_name, versions.version, versions.stage)}
    acts = actions.drop_duplicates(["action_id"]).copy()
    acts["act"] = acts.action.str.strip().str.upper()
    acts = acts[acts.act.isin(VALID)]
    acts = acts[[(m, v) in stage for m, v in zip(acts.model_name, acts.model_version)]]
    acts = acts.sort_values(["approval_timestamp", "action_id"])
    last, reason = {}, {}
    for a in acts.itertuples():
        key = (a.model_name, a.model_version)
        last[key] = a.act
        if a.act == "APPROVE":
            stage[key] = {"None": "Staging", "Staging": "Production"}.get(stage[key], stage[key])
        elif a.act == "PROMOTE":
            for other, s in list(stage.items()):
                if other[0] == key[0] and other != key and s == "Production":
                    stage[other] = "Archived"
            stage[key] = "Production"
        elif a.act == "REJECT":
            c = a.comments
            reason[key] = "No reason provided" if c is None or c == "" else c
    return {k: (stage[k], last.get(k), reason.get(k)) for k in stage}


def synthetic_actions():
    # Made-up registry events for this test: promotions of siblings, repeated
    # approvals, an archived version brought back, unknown and padded actions.
    t = pd.Timestamp("2026-03-05 10:00:00")
    versions = pd.DataFrame({
        "model_name": ["m"] * 5 + ["n"],
        "version": ["1", "2", "3", "10", "9", "1"],
        "stage": ["Production", "None", "Staging", "Archived", "Production", "None"],
    })
    rows = [
        (1, "m", "2", " approve ", t, "x"), (2, "m", "3", "APPROVE", t, None),
        (3, "m", "2", "APPROVE", t + pd.Timedelta(1, "s"), ""), (4, "m", "10", "PROMOTE", t + pd.Timedelta(2, "s"), "go"),
        (5, "m", "3", "reject", t + pd.Timedelta(3, "s"), ""), (6, "m", "2", "PROMOTE", t + pd.Timedelta(3, "s"), None),
        (7, "m", "9", "APPROVE", t + pd.Timedelta(4, "s"), "z"), (8, "m", "11", "APPROVE", t, None),
        (9, "n", "1", "FROBNICATE", t, None), (10, "n", "1", "REVIEW", t, None), (10, "n", "1", "REVIEW", t, None),
    ]
    actions = pd.DataFrame(rows, columns=["action_id", "model_name", "model_version", "action",
                                          "approval_timestamp", "comments"])
    actions["approver"] = "someone"
    return versions, actions


def compare(spark, versions: pd.DataFrame, actions: pd.DataFrame, folder):
    versions.to_parquet(table_path(folder, "model_versions"))
    actions.to_parquet(table_path(folder, "stage_actions"), coerce_timestamps="us", allow_truncated_timestamps=True)
    want = sequential_replay(versions, actions)
    got = {(x.model_name, x.version): (x.stage_after, x.last_action, x.reject_reason)
           for x in r.apply_stage_actions(spark, str(folder)).collect()}
    assert got == want


def test_replay_synthetic(spark, tmp_path):
    v, a = synthetic_actions()
    v["creation_timestamp"] = 0
    compare(spark, v, a, tmp_path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_replay_tables(spark, folder, tmp_path):
    v = pd.read_parquet(table_path(sf_dir(folder), "model_versions"))
    a = pd.read_parquet(table_path(sf_dir(folder), "stage_actions"))
    compare(spark, v, a, tmp_path)
