"""The board of current conditions over a stream with stops, repeats and late lines; all reports are made up."""

import random

from builders import BASE, FILE_LINES_SCHEMA, obs, station_tables

from stratus.streaming import conditions


def test_board_ignores_order_repeats_and_restarts(spark, tmp_path):
    r = random.Random(1)
    files = {}
    for i in range(6):
        lines = [obs(f"S{i % 3}", f"2002-01-{r.randrange(1, 20):02}T0{r.randrange(9)}:00:00", str(i), "1", r.choice(["", "M", str(k)]), "", r.choice(["", "4"])) for k in range(30)]
        files[i] = (f"{BASE}/2002/{i}.csv", 503 if i == 5 else 200, lines)
    files[7] = (f"{BASE}/2002/7.csv", 200, [obs("S0", "2009-01-01T00:00:00", "1", "1", "99"), obs("S0", "2009-01-02T00:00:00", "1", "1")])
    station_files, file_lines = station_tables(spark, files)
    rows = [tuple(x) for x in file_lines.where("not (file_id = 7 and line_no = 1)").collect()]  # file 7 has no header yet
    r.shuffle(rows)

    folder, out = str(tmp_path / "lines"), str(tmp_path / "out")
    for part in (rows[:60], rows[60:] + rows[:30], rows[10:50]):
        spark.createDataFrame(part, FILE_LINES_SCHEMA).repartition(2).write.mode("append").parquet(folder)
        conditions.run_conditions_stream(conditions.line_stream(spark, folder, files_per_batch=1), out).awaitTermination()

    def board(lines):
        best = {}
        for file_id, line_no, line in lines:
            cells = [c.strip('"') for c in line.split('","')]
            if cells[0] == "STATION" or file_id == 5:
                continue
            number = lambda text: float(text) if text.isdigit() else None
            dry, wet, wind = (number(cells[i]) for i in (10, 20, 23))
            if (dry, wet, wind) != (None, None, None):
                key = (cells[1], file_id, line_no)
                best[cells[0]] = max(best.get(cells[0], (("",), None)), (key, (cells[2], cells[3], dry, wet, wind)), key=lambda b: b[0])
        return {s: (k[0], *k[1:], *v) for s, (k, v) in best.items()}

    read = lambda: {x[0]: (x[1].isoformat(), *x[2:]) for x in conditions.current_conditions(out, station_files).collect()}
    assert read() == board([x for x in rows if x[0] != 7])
    # The header of file 7 arrives after its reports and lets them in.
    file_lines.where("file_id = 7 and line_no = 1").write.mode("append").parquet(folder)
    conditions.run_conditions_stream(conditions.line_stream(spark, folder), out).awaitTermination()
    assert read() == board(rows) and read()["S0"][0] == "2009-01-01T00:00:00"
