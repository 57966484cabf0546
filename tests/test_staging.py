import datetime as dt

from citylens.plans.staging import staging_load
from citylens.sources.warehouse import read_table


def test_staging_tables_reach_the_written_warehouse(spark, tables, tmp_path):
    write, base = tables
    day = dt.date(2026, 1, 5)
    write("dim_zone", [(1, "Old", "V", "R", "FR", 1), (2, "Port", "V", "R", "FR", 2)])
    write("dim_accidents", [(10, "choc", "faible")])
    write("dim_delinquence", [(20, "vol", "202501")])
    write("fact_safetyroad", [(5, 1, 10, " 20.0", 7.0, "1,5", day, 1)])
    write("staging_zones", [(1, "New"), (3, "Gare"), (4, None)])
    write("staging_incidents", [(1, 10, "choc", "grave", None, None, None), (2, 11, "chute", "faible", None, None, None),
                                (3, None, None, None, 21, "vol", "202601")])
    write("staging_trafic", [(1, 1, 10, 20, 9.0, 2.5, day), (2, 3, 11, 21, 4.0, 0.5, day), (3, 3, 11, 21, 6.0, 0.5, day),
                             (4, 1, None, None, 3.0, None, None)])

    def load(source, name):
        out = str(tmp_path / name)
        rows = staging_load(spark, source, out).collect()
        return out, {r["table_name"]: (r["inserted"], r["updated"], r["ignored"], r["n_after"]) for r in rows}

    def stored(folder, name):
        return sorted(map(tuple, read_table(spark, folder, name).collect()))

    out, report = load(base, "first")
    assert report == {"dim_zone": (1, 1, 0, 3), "dim_accidents": (1, 1, 0, 2), "dim_delinquence": (1, 0, 0, 2),
                      "fact_safetyroad": (2, 0, 1, 3)}
    assert stored(out, "dim_zone") == [(1, "New", "V", "R", "FR", 1), (2, "Port", "V", "R", "FR", 2), (3, "Gare", None, None, None, 5)]
    assert stored(out, "dim_accidents") == [(10, "choc", "grave"), (11, "chute", "faible")]
    assert stored(out, "dim_delinquence") == [(20, "vol", "202501"), (21, "vol", "202601")]
    assert stored(out, "fact_safetyroad") == [(5, 1, 10, " 20.0", 7.0, "1,5", day, 1), (7, 3, 11, "21", 4.0, "0,5", day, None),
                                              (9, 1, None, None, 3.0, None, None, None)]

    for name in ("staging_zones", "staging_incidents", "staging_trafic"):
        read_table(spark, base, name).write.parquet(f"{out}/{name}.parquet")
    _, again = load(out, "second")
    assert {name: r[0] for name, r in again.items()} == dict.fromkeys(again, 0)
