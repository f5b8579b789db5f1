"""Small hand-made feed rows for operator tests (all values are made up for the tests)."""

from __future__ import annotations

from railpulse.sources.schemas import STOP_EVENT_SCHEMA


def feed_rows(spark, journeys, source_file="punctuality_raw_2022_01", day="03JAN2022", start_record=1):
    """Rows for journeys given as {train_no: [(ptcar_no, planned_arr, planned_dep, delay_arr), ...]}.

    Times are ``H:MM:SS`` text on ``day``; ``None`` leaves a value empty.
    """
    names = STOP_EVENT_SCHEMA.fieldNames()
    rows = []
    rid = start_record
    for train_no, stops in journeys.items():
        for ptcar, arr, dep, delay in stops:
            r = dict.fromkeys(names)
            r.update(
                record_id=rid, source_file=source_file, datdep=day, train_no=train_no, ptcar_no=ptcar,
                relation="IC 01", train_serv="NMX", ptcar_lg_nm_nl=f"Station {ptcar}",
                planned_time_arr=arr, planned_date_arr=day if arr else None,
                planned_time_dep=dep, planned_date_dep=day if dep else None,
                real_time_arr=arr, real_date_arr=day if arr else None,
                real_time_dep=dep, real_date_dep=day if dep else None,
                delay_arr=delay, delay_dep=0 if dep else None,
            )
            rows.append(tuple(r[n] for n in names))
            rid += 1
    return spark.createDataFrame(rows, STOP_EVENT_SCHEMA)


def straight_journey(ptcars, first_hour=6, leg_minutes=5, delays=None):
    """Stops of one journey with planned legs of ``leg_minutes`` and one-minute dwells."""
    out = []
    t = first_hour * 60
    for i, p in enumerate(ptcars):
        arr = None if i == 0 else f"{t // 60}:{t % 60:02d}:00"
        dep = None if i == len(ptcars) - 1 else f"{(t + 1) // 60}:{(t + 1) % 60:02d}:00"
        d = None if i == 0 else (delays[i] if delays else 0)
        out.append((p, arr, dep, d))
        t += 1 + leg_minutes
    return out
