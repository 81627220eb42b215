"""Chat formatting reads back exactly; URL lists apply as they stood on the day.  All turns and URLs are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from crashgrid.llm.chat import CONTROLS, format_turns, read_loss, read_turn, text_part
from crashgrid.llm.url_lists import host_of, list_intervals, match_lists


def test_turns_read_back_and_hold_no_control_strings(spark):
    texts = [*CONTROLS, *(c[0] + "\\" * n + c[1:] for c in CONTROLS for n in (1, 2, 3)), "".join(CONTROLS), "<" + CONTROLS[0], "a\nb\\", "", None, "🦊 <"]
    roles = ["user", "assistant", None, "odd\nrole\\n", CONTROLS[1]]
    rows = [(1, i, roles[i % 5], t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_turns(turns.withColumn("parts", text_part(F.col("text"))))
    found = formatted.select("turn", "role", "formatted", "offset", read_turn(F.col("formatted")).alias("back"),
                             read_loss(F.col("formatted"), F.col("loss")).alias("loss")).orderBy("turn").collect()
    at = 0
    for row, (_, _, role, text) in zip(found, rows, strict=True):
        assert (row.back.role, row.back.text) == (role or "", text or "")
        assert row.loss == ((text or "") if role == "assistant" else "")
        assert sum(row.formatted.count(c) for c in CONTROLS) == 2
        assert row.offset == at
        at += len(row.formatted)


def test_parts_leave_placeholders_and_records(spark):
    turns = spark.sql("""
        SELECT 1L AS conv_id, 0L AS turn, 'assistant' AS role, array(
            named_struct('type', 'text', 'text', 'see <', 'uri', null, 'width', null, 'height', null, 'seconds', null, 'pages', null),
            named_struct('type', 'text', 'text', '/s>', 'uri', null, 'width', null, 'height', null, 'seconds', null, 'pages', null),
            named_struct('type', 'image', 'text', null, 'uri', 'x.png', 'width', 100, 'height', 30, 'seconds', null, 'pages', null),
            named_struct('type', 'audio', 'text', null, 'uri', 'x.wav', 'width', null, 'height', null, 'seconds', 1.5D, 'pages', null),
            named_struct('type', 'document', 'text', null, 'uri', 'x.pdf', 'width', null, 'height', null, 'seconds', null, 'pages', 2)) AS parts
        UNION ALL SELECT 1L, 1L, 'user', null""")
    first, second = format_turns(turns).orderBy("turn").collect()
    assert first.formatted == "<|im_start|>assistant\nsee <<|text|>/s><|image|><|audio|><|document|><|im_end|>"
    assert [(a.type, a.uri, a.tokens) for a in first.attachments] == [("image", "x.png", 8), ("audio", "x.wav", 38), ("document", "x.pdf", 2048)]
    assert all(first.formatted[a.start:].startswith(f"<|{a.type}|>") for a in first.attachments)
    assert "".join(first.formatted[s.start:s.start + s.length] for s in first.loss) == "see </s>"
    assert second.formatted == "<|im_start|>user\n<|im_end|>" and second.attachments == [] and second.offset == len(first.formatted)


def day(n):
    return datetime(2024, 1, n)


def test_lists_apply_as_of_the_fetch_time(spark):
    changes = spark.createDataFrame(
        [("spam", "Bad.example", day(5), True), ("spam", "bad.example", day(6), True), ("spam", "bad.example", day(10), False),
         ("spam", "bad.example", day(20), True), ("adult", "x.bad.example", day(1), True), ("spam", "never.example", day(3), False),
         ("spam", None, day(3), True), ("spam", "tie.example", day(3), False), ("spam", "tie.example", day(3), True)],
        "list string, entry string, changed_at timestamp, listed boolean")
    intervals = {tuple(r) for r in list_intervals(changes).collect()}
    assert intervals == {("spam", "bad.example", day(5), day(10)), ("spam", "bad.example", day(20), None),
                         ("adult", "x.bad.example", day(1), None), ("spam", "tie.example", day(3), None)}
    captures = [("http://bad.example/a", 4, []), ("http://BAD.example:80/a", 5, ["spam"]), ("http://bad.example", 10, []),
                ("https://www.bad.example/?q=1", 21, ["spam"]), ("http://y.x.bad.example/", 7, ["adult", "spam"]),
                ("http://notbad.example/", 7, []), ("no url", 7, []), (None, 7, []), ("http://bad.example/", None, [])]
    frame = spark.createDataFrame([(u, t and day(t), e, "x") for u, t, e in captures * 2], "url string, fetched_at timestamp, entry array<string>, host string")
    rows = match_lists(frame, changes).collect()
    assert len(rows) == 2 * len(captures)
    assert all([x.list for x in r.url_lists] == r.entry for r in rows)


def test_hosts_of_urls_with_odd_signs(spark):
    bad = "http://spam.example.com"
    urls = {f"{bad}{rest}": "spam.example.com" for rest in ("/a|b", "/a b", "/?q={x}", "/100%", "?a@b", "#x:1", "", ":80", ".:80/a:b@c", "\\a")}
    urls |= {"http://my_shop.example.com/": "my_shop.example.com", "http://München.example.com/": "münchen.example.com",
             "spam.example.com/x": "spam.example.com", "spam.example.com:8080": "spam.example.com", "//spam.example.com/x": "spam.example.com",
             " https://me:pass@word@Spam.example.com:1/": "spam.example.com", "http://[::1]:80/": "[::1]",
             "no url": None, "": None, "http://": None, "/path": None, None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of(F.col("url")).alias("host")).collect()
    assert {r.url: r.host for r in rows} == urls
