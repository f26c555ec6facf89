"""Hand-written HTML test pages that present the same synthetic article in different layouts."""

TITLE = "Otters return to the valley"
PARAGRAPHS = [
    "After forty years, otters have been seen again on the upper river, say the wardens who patrol it every week.",
    "The water is cleaner than at any time since the mill closed, and the trout have come back first.",
    "Nobody knows how many there are. A count is planned for the spring, when tracks show best in the mud.",
]
ARTICLE = " ".join([TITLE, *PARAGRAPHS])

_BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
_ARTICLE_HTML = f"<h1>{TITLE}</h1>{_BODY}"
_NAV_LINKS = "".join(
    f'<a href="/{name}">{name}</a> '
    for name in ("Home", "Nature", "Sport", "Weather", "Contact")
)
_TEASERS = "".join(
    f'<li><a href="/{n}">Another story that you may like, number {n}</a>'
    for n in range(4)
)
_TEASER_LIST = f"<ul>{_TEASERS}</ul>"
_READER_COMMENT = (
    "I saw one myself last Tuesday by the old weir, and it was not shy at all, so I stayed for an hour. "
    * 3
)
_COPYRIGHT_NOTICE = "Copyright 2031 The Valley Times, a made-up paper."
_COOKIE_NOTICE = "We use cookies to make this site work, and to count our visitors."

LAYOUTS = {
    "semantic": f"""<html><head><title>Times</title><style>p {{margin: 0}}</style>
        <script>var end = "</p>";</script></head>
        <body><header><h1><a href="/">The Valley Times</a></h1><nav>{_NAV_LINKS}</nav></header>
        <main><article>{_ARTICLE_HTML}</article><section id="comments"><h2>3 comments</h2>
        <article><p>{_READER_COMMENT}</p></article><article><p>{_READER_COMMENT}</p></article></section></main>
        <aside><h3>About us</h3><p>{_READER_COMMENT}</p></aside><footer>{_COPYRIGHT_NOTICE}</footer></body></html>""",
    "named": f"""<div id="cookieBanner">{_COOKIE_NOTICE}<button>Fine</button></div><div class="top-menu">{_NAV_LINKS}</div>
        <div class="wrapper has-sidebar"><div class="post"><h2>{TITLE}</h2>
        <div class="entry-content">{_BODY}</div></div>
        <div class="comment-list"><div class="comment"><b>Kim</b><p>{_READER_COMMENT}</p></div></div>
        <div class="sidebar">{_TEASER_LIST}</div></div><div class="site-footer">{_COPYRIGHT_NOTICE}</div>""",
    "unnamed": f"""<div class="x1">{_NAV_LINKS}</div><div class="x2"><div class="x3">{_ARTICLE_HTML}</div>
        <div class="x4"><h3>More</h3>{_TEASER_LIST}</div></div><div class="x5">{_COPYRIGHT_NOTICE} {_NAV_LINKS}</div>""",
    "unnamed with comments": f"""<div>{_COOKIE_NOTICE}</div><div>{_NAV_LINKS}</div><div>{_ARTICLE_HTML}</div>
        <div><h3>Readers write</h3><div><b>Kim</b><p>{_READER_COMMENT}</p></div><div><b>Sam</b><p>{_READER_COMMENT}</p></div></div>
        <div>{_COPYRIGHT_NOTICE}</div>""",
    "table": f"""<table><tr><td colspan="2">{_NAV_LINKS}<tr><td>{_TEASER_LIST}<td>{_ARTICLE_HTML}<tr><td colspan="2">{_COPYRIGHT_NOTICE}</table>""",
    "interrupted": f"""<nav>{_NAV_LINKS}</nav><article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}</p>
        <div class="advert">Buy two boats, get a third one free, this week only.</div><p>{PARAGRAPHS[1]}</p>
        <aside>{_TEASER_LIST}</aside><form><p>Get our letter every morning.</p><label>Address</label><input></form>
        <p>{PARAGRAPHS[2]}</p><p style="display: none">Cheap watches here.</p><div class="share">{_NAV_LINKS}</div>
        <div class="comments"><p>{_READER_COMMENT}</p><p>{_READER_COMMENT}</p></div></article><footer>{_COPYRIGHT_NOTICE}</footer>""",
    "line breaks": f"""<div id="nav">{_NAV_LINKS}</div><div id="content"><h1>{TITLE}</h1>{"<br><br>".join(PARAGRAPHS)}</div>
        <div id="footer">{_COPYRIGHT_NOTICE}</div>""",
    "unclosed": f"""<BODY><NAV>{_NAV_LINKS}</NAV><ARTICLE><H1>{TITLE}</H1><P><B>{"<BR><P>".join(PARAGRAPHS)}</ARTICLE>
        <FOOTER>{_COPYRIGHT_NOTICE}""",
    "sections": f"""<header>{_NAV_LINKS}</header><main><h1>{TITLE}</h1>
        {"".join(f"<section><div><p>{paragraph}</p></div></section>" for paragraph in PARAGRAPHS)}</main>
        <div role="contentinfo">{_COPYRIGHT_NOTICE}</div>""",
    "flat": f"<header>The Valley Times</header><nav>{_NAV_LINKS}</nav>{_ARTICLE_HTML}<footer>{_COPYRIGHT_NOTICE}</footer>",
    "inside a form": f"""<form action="/"><input type="hidden"><div class="menu">{_NAV_LINKS}</div>
        <div class="story">{_ARTICLE_HTML}</div><div class="footer">{_COPYRIGHT_NOTICE}</div></form>""",
    "foreign names": f"""<div class="kopf">{_NAV_LINKS}</div><div class="hinweis">{_COOKIE_NOTICE}</div>
        <div class="beitrag"><h1>{TITLE}</h1><div class="inhalt">{_BODY}</div></div>
        <div class="leser"><h3>Leser</h3><ul><li><b>Kim</b> {_READER_COMMENT}<li><b>Sam</b> {_READER_COMMENT}</ul></div>""",
    "nothing but text": f"<article>{ARTICLE}</article>",
    "bare": _ARTICLE_HTML,
}
