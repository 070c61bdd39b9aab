"""Web page operators on small made-up pages."""

import hashlib

from reelhouse.llm import warc, wrappers

PAGE = """<html><head><title>t</title><script>var x = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div>{open}<h1>A &amp; B</h1><p>First<b>ly</b> <i>some</i>
 text<br>here<p>{body}</p><form>Name <input></form><div class="comments"><p>I disagree</p></div>{close}
<aside>Related</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_with_and_without_an_article(spark):
    body = "word " * 60
    rows = [(i, f"http://Host{i % 2}.example/{i}", PAGE.format(body=body, open="<article>" if i % 2 else '<div class="story">', close="</article>" if i % 2 else "</div>")) for i in range(6)]
    rows += [(6, None, None), (7, "nonsense", ""), (8, "http://host1.example/x", "plain text only")]
    found = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = "A & B Firstly some text here " + body.strip()
    assert found == dict.fromkeys(range(6), expected) | {6: "", 7: "", 8: "plain text only"}


def test_captions_and_named_sections_stay():
    """A made-up article whose ids come from its headings, with notices between the sections."""
    kept = ['<h2 id="related-work">Related work</h2>', '<h2 id="search">Search</h2>', '<section id="social-policy"><p>Social policy</p></section>',
            '<section id="search"><p>How to search</p></section>', "<figure><img><figcaption>A caption</figcaption></figure>"]
    dropped = ['<div class="ad">Buy</div>', '<div class="comment-list">I disagree</div>', '<div id="comments">Me too</div>', '<div class="share-buttons">Share</div>',
               '<div class="cookie-notice">We use cookies</div>', "<nav>Home</nav>"]
    page = "<body><div id='site-search'>Find</div><article><p>" + "word " * 40 + "</p>" + "".join(map("".join, zip(kept + [""], dropped, strict=True))) + "</article></body>"
    assert wrappers.main_text(page) == "word " * 40 + "Related work Search Social policy How to search A caption"
    assert wrappers.main_text("<div><h2 id='related-work'>Related work</h2><p>Text</p></div>") == "Related work Text"


def test_archives_round_trip_in_equal_files(spark, scratch):
    big = "<p>é</p>" * 200
    rows = [(1, "u1", big), (2, "u\r\n2", "small"), (3, "u3", big), (4, None, None), (5, "u5", "small"), (9000, "u6", big + "x"), (9001, "u7", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    digests = []
    for run, parts in enumerate((1, 4)):
        folder = f"{scratch}/archives-{run}"
        warc.write_archives(pages.repartition(parts), folder, file_bytes=900, shard_bytes=3000)
        found = {int(r.page_id): r for r in warc.read_archives(spark, folder).collect()}
        for page, _, html in rows:
            payload = (html or "").encode()
            assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {1: "9001", 3: "9001"}
        names = sorted(r.name for r in spark.read.parquet(f"{folder}/_manifest").collect())
        digests.append([(n, hashlib.sha1(open(f"{folder}/{n}", "rb").read()).hexdigest()) for n in names])
    assert digests[0] == digests[1] and len(digests[0]) > 1


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
    assert wrappers.extract_text(pages).count() == 0


def test_many_structures_of_one_host(spark):
    """Made-up pages whose menus and numbered sections all differ; more structures than one task aligns."""
    rows = []
    for i in range(450):
        menu = "".join(f"<div class='{'abcdefghi'[k]}x'><p>m</p></div>" for k in range(9) if i >> k & 1)
        rows.append((i, "http://one.example/", f"{menu}<div id='post-{i}'><p>{'text ' * 40}{i}</p><p>end</p></div><div class='zz'><p>last</p></div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_text(pages).collect()}
    assert found == {i: "text " * 40 + f"{i} end" for i in range(450)}


def test_shards_stay_even_beside_far_off_ids(spark, scratch):
    """Made-up pages with one id far from the others, one without an id, and negative ids."""
    ids = [*range(-50, 150), 9_000_000_000_000_000_000, None]
    pages = spark.createDataFrame([(i, None, "x" * 500) for i in ids], "page_id long, url string, html string")
    starts = warc.shard_starts(pages, 10_000).tolist()
    counts = [sum(a <= i < b for i in ids[:200]) for a, b in zip([-50, *starts], [*starts, 1 << 63], strict=True)]
    assert 20 <= len(counts) <= 45 and max(counts) <= 10
    warc.write_archives(pages, f"{scratch}/far", shard_bytes=10_000)
    found = warc.read_archives(spark, f"{scratch}/far").collect()
    assert sorted(map(repr, ids)) == sorted(str(r.page_id) for r in found) and all(r.payload_bytes == 500 for r in found)
    assert warc.shard_starts(pages.limit(0), 10).size == 0


def test_classes_that_describe_the_page_remove_nothing():
    """Made-up pages with classes as blogs have them, and one nested deeply with unclosed quotes."""
    body = "word " * 40
    for name in ("no-sidebar", "has-sidebar", "comments-open", "sidebar"):
        assert wrappers.main_text(f"<body class='{name}'><article><p>{body}</p></article></body>") == body.strip()
        assert wrappers.main_text(f"<div class='{name}'><article><p>{body}</p><div class='comment-body'>No!</div></article></div>") == body.strip()
    assert wrappers.main_text(f"<div class='post share-enabled'><p>{body}</p></div><div class='site-footer'>us</div>") == body.strip()
    assert wrappers.main_text("<div>" * 3000 + body + "</div>" * 3000 + "<nav>Home</nav>") == body.strip()
    assert wrappers.main_text(f"<article>{body}</article>" + "<a title=\"" * 5000).startswith(body.strip())


def test_phrases_that_all_pages_of_a_host_repeat_go(spark):
    """Made-up sites: one signs every article alike, one has versions of one article, one has too few pages to tell."""
    rows, expected = [], {}
    for i in range(36):
        host, story = ("signed", "versions", "few")[0 if i < 20 else 1 if i < 32 else 2], f"story{i} " * 40
        if host == "versions":
            story = "same words " * 30
        often = "<p>Often said</p>" if i % 3 else ""
        end = f"<p>Version {i}</p>" if host == "versions" else "<h2>Credits</h2><p>Follow us every day</p>"
        rows.append((i, f"http://{host}.example/{i}", f"<div class='post'><p>{story}</p>{often}{end}</div>"))
        kept = [story.strip(), "Often said" * bool(often), {"signed": "Credits", "versions": f"Version {i}", "few": "Credits Follow us every day"}[host]]
        expected[i] = " ".join(filter(None, kept))
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == expected
    assert wrappers.main_text("<p>super<wbr>market</p>") == "supermarket"
