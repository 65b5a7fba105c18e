"""Made-up pages with marked main text, from which the page model learns.

``data-main`` marks an element that belongs to the article, with everything below it, and
``data-other`` one that does not.  ``{w}``, ``{s}`` and ``{l}`` stand for a few words, a sentence
and a long paragraph.  Each of ``INSERTS`` also stands in the middle of an article, once with a
sentence and once with a long paragraph for ``{t}``.
"""

from __future__ import annotations

_MENU = "<ul><li><a href='/a'>{w}</a></li><li><a href='/b'>{w}</a></li><li><a href='/c'>{w}</a></li><li><a href='/d'>{w}</a></li></ul>"
_TALK = "<div class='comment'><h4>{w}</h4><p>{s}</p><p>{l}</p></div><div class='comment'><p>{s}</p></div>"

PAGES = (
    "<body><nav>" + _MENU + "</nav><div class='ad'>{s}</div><article data-main><h1>{s}</h1><p>{l}<p>{s}<p>{l}<p>{w}<p>{l}</article><footer>{s}</footer>",
    "<body><header><h2>{w}</h2>" + _MENU + "</header><main data-main><h1>{s}</h1><p>{l}</p><p>{w}</p><blockquote><p>{s}</p></blockquote><p>{l}</p></main>"
    "<aside><h3>{w}</h3>" + _MENU + "<p>{s}</p></aside><footer><p>{s}</p><p>{w}</p></footer>",
    "<body><div id='cookie-notice'><p>{l}</p><p><a href='#'>{w}</a></p></div><div class='header'>{w}</div><div class='menu'>" + _MENU + "</div>"
    "<div id='content' data-main><h1>{w}</h1><p>{l}</p><p>{l}</p><ul><li>{s}</li><li>{s}</li></ul><p>{s}</p></div>"
    "<div class='sidebar'><h3>{w}</h3><p>{l}</p>" + _MENU + "</div><div id='footer'><p>{s}</p></div>",
    "<body><div class='wrapper'><div class='top-nav'>" + _MENU + "</div><div class='post-body' data-main><h2>{s}</h2><p>{l}</p><div class='advert' data-other><p>{s}</p></div>"
    "<p>{l}</p><p>{s}</p></div><section id='comments'><h3>{w}</h3>" + _TALK + "</section></div><div class='copyright'>{s}</div>",
    "<body><article data-main><header><h1>{s}</h1><p data-other>{w}</p></header><p>{l}</p><p>{s}</p><table><tr><td>{w}</td><td>{w}</td></tr></table><p>{l}</p>"
    "<aside class='related' data-other><h4>{w}</h4>" + _MENU + "</aside><section class='comments' data-other>" + _TALK + "</section></article><footer>" + _MENU + "<p>{s}</p></footer>",
    "<body><form class='search'><label>{w}</label></form><div><div><a href='/'>{w}</a></div><div data-main><h1>{s}</h1><div>{l}</div><div>{l}</div><div>{s}</div><div>{l}</div></div></div>"
    "<div class='newsletter'><p>{s}</p><form><p>{w}</p></form></div><div class='social-share'>" + _MENU + "</div>",
    "<body><div class='banner'><p>{s}</p></div><nav class='breadcrumb'><a href='/'>{w}</a> <a href='/x'>{w}</a></nav><section class='story' data-main><h1>{s}</h1><h2>{w}</h2><p>{l}</p>"
    "<h2>{w}</h2><p>{s}</p><p>{l}</p><pre>{s}</pre></section><div class='promo'><h3>{w}</h3><p>{s}</p></div><footer><div>{w}</div></footer>",
    "<body><header><p>{s}</p></header><nav>" + _MENU + "</nav><main><article class='entry' data-main><h1>{w}</h1><p>{s}</p><p>{s}</p><p>{w}</p></article>"
    "<div id='disqus' class='comments'><ol><li class='comment'><p>{l}</p></li><li class='comment'><p>{s}</p></li></ol></div></main><aside><p>{l}</p></aside><footer>{s}</footer>",
)

INSERTS = (
    "<p class='notice' data-other>{t}</p>", "<div class='advert' data-other>{t}</div>", "<div class='ad' data-other><p>{t}</p><p>{s}</p></div>",
    "<aside data-other>{t}</aside>", "<aside data-other><h4>{w}</h4><p>{t}</p></aside>", "<form data-other><p>{t}</p></form>",
    "<footer data-other><p>{t}</p></footer>", "<div class='comments' data-other><p>{t}</p><p>{t}</p></div>",
    "<section id='comments' data-other><h3>{w}</h3><div class='comment'><p>{t}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<blockquote><p>{t}</p></blockquote>", "<div>{t}</div>", "<div><p>{t}</p><p>{s}</p></div>", "<section><h2>{w}</h2><p>{t}</p></section>",
)
_ARTICLES = ("<article data-main><header><h1>{s}</h1><p data-other>{t}</p></header><p>{l}</p>{x}<p>{s}</p></article>",
             "<div class='post' data-main><h1>{w}</h1><p>{l}</p><p>{w}</p>{x}<p>{l}</p></div>")

_FILL = {"{w}": "three short words", "{s}": "a sentence of this page has about a dozen plain words in it",
         "{l}": " ".join(["a long paragraph goes on and tells the reader something new with every clause"] * 4)}


def labelled_pages() -> list[str]:
    """The pages with their placeholders filled in."""
    out = []
    inserted = [article.replace("{x}", insert).replace("{t}", text) for article in _ARTICLES for insert in INSERTS for text in ("{s}", "{l}")]
    for page in (*PAGES, *(f"<body><nav>{_MENU}</nav>{article}<footer>{{s}}</footer>" for article in inserted)):
        for mark, text in _FILL.items():
            page = page.replace(mark, text)
        out.append(page)
    return out
