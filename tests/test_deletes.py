"""How deletes rewrite the stored tables."""

from __future__ import annotations

from labledger.model import RAW_SCHEMAS
from labledger.plans.deletes import CascadeDelete


def test_a_delete_rewrites_reports_without_shuffling_their_text(spark):
    rows = {"attack_scenarios": [{"id": 1}, {"id": 2}],
            "exercises": [{"id": i, "attack_scenario_id": i} for i in (1, 2)],
            "reports": [{"id": i, "exercise_id": i, "content": "text"} for i in (1, 2)]}
    db = {t: spark.createDataFrame(rows.get(t, []), schema) for t, schema in RAW_SCHEMAS.items()}
    db["bonus_grades"], db["lab_reservations"] = db.pop("bonus_requests"), db.pop("reservation_requests")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        delete = CascadeDelete(db, "attack_scenarios", spark.createDataFrame([(1,)], "id long"))
        reports = delete.changed_tables()["reports"]
        assert [r.id for r in reports.collect()] == [2]
        assert "hashpartitioning" not in reports._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
