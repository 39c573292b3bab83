"""Secret scanning against Python's own regular expressions, and the ledger's incremental runs."""

import hashlib
import re

from hygrotherm.llm import secrets
from tests.llm.texts import documents, save

# Made-up credentials in the shapes that the rules look for.
KEY = "AKIA" + "Z9" * 8
TEXTS = [
    "",
    None,
    "nothing here",
    f"password=hunter22 and {KEY}; again token : 'abc' SECRET=\"abcdef\"",
    "api_key=0123456789abcdef0123456789abcdef",
    "secret: token: abcdefgh",
    "ſecret=longenough password=" + "a" * 5,
    "é😀 passwd:  xyzxyz " + "f" * 24 + "\n" + "0" * 23,
    "token=aaaaaa" * 300,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "Qz" * 18,
    KEY + "\x00" + KEY,
    "x" * 200_000 + "password=abcdef",
]
TEXTS += [TEXTS[3]] * 5


def expected(text):
    text = text or ""
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = ["assign", "access", "hex"]
    joined = ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in sorted(spans))
    counts = [sum(k == i for _, k, _ in spans) for i in range(3)]
    return (*counts, hashlib.sha256(joined.encode()).hexdigest())


def test_places_and_counts(spark, scratch_dir):
    save(documents(spark, TEXTS), scratch_dir, "documents")
    rows = secrets.secret_report(spark, scratch_dir).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [expected(t) for t in TEXTS]
    assert rows[9]["spans"] == "private_key:0:31,hosting_token:32:72"


def test_empty_table(spark, scratch_dir):
    save(documents(spark, []), scratch_dir, "documents")
    assert secrets.secret_report(spark, scratch_dir).count() == 0


def test_ledger_scans_only_new_blobs_and_rule_versions(spark, scratch_dir):
    path = f"{scratch_dir}/ledger"
    versions = secrets.with_blob_id(documents(spark, TEXTS).select("doc_id", "text"))
    first = secrets.update_ledger(versions.select("blob_id", "text"), path)
    blobs = versions.select("blob_id").distinct().count()
    assert first.count() == blobs
    assert secrets.update_ledger(versions.select("blob_id", "text"), path).count() == blobs
    newer = secrets.SecretRule("access", "AKIA[A-Z0-9]+", least=21, version=2)
    rules = (secrets.ASSIGNED, newer, secrets.HEX_STRING)
    pending = secrets.scan_unseen(versions.select("blob_id", "text"), spark.read.parquet(path), rules)
    assert {tuple(r["rules"]) for r in pending.collect()} == {("access@2",)}
    after = secrets.findings_by_path(versions, secrets.update_ledger(versions, path, rules), rules)
    found = {r["doc_id"]: r["findings"] for r in after.collect()}
    assert {f["kind"] for f in found[3]} == {"assign"}


def test_redaction_keeps_everything_else(spark):
    docs = documents(spark, TEXTS)
    out = secrets.redact_secrets(docs)
    assert out.columns == docs.columns
    text = {r["doc_id"]: r["text"] for r in out.collect()}
    assert len(text) == len(TEXTS)
    assert text[1] is None and text[2] == TEXTS[2]
    assert text[3] == "[SECRET] and [SECRET]; again token : 'abc' [SECRET]\""
    assert text[4] == "[SECRET]"
    assert text[8] == "[SECRET]"


def test_whole_private_keys_are_masked(spark):
    # Made-up key bodies.
    lines = ["MIIEvQ+/" * 8] * 12 + ["Zm9vYmFy/w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    keys = [
        "\n".join([begin, *lines, end]),
        "\r\n".join([begin, *headers, *lines, end]),
        "\\n".join([begin, *lines, end]),
        " ".join([begin, *lines, end]),
        "\n".join([begin, *lines]),
        "\n".join([begin, *headers, *lines]),
        "\n".join([begin, lines[0], "MIIE"]),
        "\n".join([begin, "MIIE"]),
    ]
    texts = [f"before {k}\n\nafter it - more words" for k in keys]
    texts.append(f"{begin} starts a key - " + "a-b " * 100_000)
    texts.append(f"{keys[4]}\n{keys[0]}\nlast words")
    out = [r["text"] for r in secrets.redact_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert out[:-2] == ["before [SECRET]\n\nafter it - more words"] * len(keys)
    assert out[-2] == "[SECRET]" + texts[-2][len(begin) :]
    assert out[-1] == "[SECRET]\n[SECRET]\nlast words"


def test_later_runs_scan_only_new_texts(spark, scratch_dir):
    path = f"{scratch_dir}/ledger"
    save(documents(spark, TEXTS[:5]), scratch_dir, "documents")
    first = secrets.secret_report(spark, scratch_dir, path).orderBy("doc_id").collect()
    assert spark.read.parquet(path).count() == 4  # the null text is an empty one
    assert secrets.secret_report(spark, scratch_dir, path).orderBy("doc_id").collect() == first
    assert spark.read.parquet(path).count() == 4
    masked = secrets.redact_secrets(documents(spark, TEXTS[3:6]), ledger_path=path).orderBy("doc_id").collect()
    assert "hunter22" not in masked[0]["text"]
    assert spark.read.parquet(path).count() == 5


def test_blobs_that_a_ledger_holds_twice_count_once(spark, scratch_dir):
    """Two runs at the same time can both add a text; the password is made up."""
    table = spark.createDataFrame([(1, "password=hunter2222", {"a": 1})], "doc_id bigint, text string, tags map<string,int>")
    path = f"{scratch_dir}/ledger"
    once = secrets.scan_texts(table, path).collect()
    spark.read.parquet(path).write.parquet(f"{scratch_dir}/copy")
    spark.read.parquet(f"{scratch_dir}/copy").write.mode("append").parquet(path)
    assert secrets.scan_texts(table, path).collect() == once and len(once[0]["findings"]) == 1
    masked = secrets.redact_secrets(table, ledger_path=path).collect()
    assert masked == [(1, "[SECRET]", {"a": 1})]
