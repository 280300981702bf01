"""Labelled pages that the extraction model learns from.

They are made up for this purpose, one for each common way to lay out a page;
``data-main`` marks the elements that belong to the article.
"""

LONG = "The river rises in the hills north of the town and is joined by two streams before it reaches the old mill. " * 3
SHORT = "It was late when they came home."

LABELLED_PAGES = [
    f"""<html><head><title>River</title></head><body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
    <div class="ad">Buy two and pay for one, only this week.</div>
    <article data-main><h1 data-main>The river</h1><p data-main>{LONG}</p><p data-main>{SHORT}</p><p data-main>Yes.</p></article>
    <footer>&copy; River news, all rights reserved. {SHORT}</footer></body></html>""",
    f"""<html><body><nav><ul><li><a href="/a">Start</a></li></ul></nav><div class="ad">{LONG}</div>
    <article data-main><h1 data-main>Short news</h1><p data-main>{SHORT}</p></article><footer>{LONG}</footer></body></html>""",
    f"""<html><body><header class="site-header"><h1>Valley Post</h1><p>News since 1901</p><ul class="menu"><li><a href="/">Home</a></li></ul></header>
    <main data-main><h1 data-main>Mill reopens</h1><h2 data-main>After ten years</h2><p data-main>{LONG}</p>
    <ul data-main><li data-main>Open on Monday</li><li data-main>Closed on Sunday</li></ul><blockquote data-main><p data-main>{SHORT}</p></blockquote>
    <aside><h3>Read more</h3><p>{SHORT}</p><ul><li><a href="/x">Flood of the year</a></li></ul></aside><p data-main>{LONG}</p></main>
    <aside class="sidebar"><h3>Popular</h3><ul><li><a href="/y">Ten walks</a></li></ul><p>{LONG}</p></aside>
    <footer><p>{SHORT}</p><ul><li><a href="/i">Imprint</a></li></ul></footer></body></html>""",
    f"""<html><body><div id="header"><div class="logo">Blog</div><div class="nav"><a href="/">Home</a> <a href="/about">About</a></div></div>
    <div class="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div>
    <div id="content" data-main><div class="post" data-main><h2 data-main>On mills</h2><div class="entry-content" data-main><p data-main>{LONG}</p><p data-main>{SHORT}</p>
    <table data-main><tbody data-main><tr data-main><td data-main>1901</td><td data-main>Built</td></tr></tbody></table><pre data-main>grind --fine</pre></div></div></div>
    <div id="comments"><h3>Comments</h3><div class="comment"><p>{LONG}</p></div><ol><li><p>{SHORT}</p></li></ol>
    <form><label>Name</label><textarea></textarea><button>Send</button></form></div>
    <div id="sidebar"><div class="widget"><h4>Archive</h4><p>{LONG}</p></div></div><div id="footer"><p>{LONG}</p></div></body></html>""",
    f"""<html><body><div class="wrapper"><div class="topbar"><p>{SHORT}</p></div><div class="menu"><ul><li><a href="/">Home</a></li></ul></div>
    <div class="article-body" data-main><h1 data-main>Water</h1>{LONG}<div data-main>{LONG}</div><div class="advertisement"><p>{LONG}</p></div><p data-main>{SHORT}</p>
    <figure data-main><figcaption data-main>The mill in spring</figcaption></figure></div>
    <section class="comments"><h2>Replies</h2><article class="comment"><p>{LONG}</p></article><article class="comment"><p>{SHORT}</p></article></section>
    <div class="newsletter"><form><p>{SHORT}</p><input><button>Subscribe</button></form></div></div></body></html>""",
    f"""<html><body><div class="alert"><p>{LONG}</p></div><header><nav><a href="/">Home</a></nav></header>
    <article data-main><header data-main><h1 data-main>Stone and water</h1><p data-main>{SHORT}</p></header><section data-main><h2 data-main>Early years</h2><p data-main>{LONG}</p>
    <dl data-main><dt data-main>Wheel</dt><dd data-main>Oak</dd></dl></section><div class="share"><a href="/s">Share</a></div>
    <div class="related"><h3>Related</h3><p>{SHORT}</p></div><section class="comments"><p>{LONG}</p></section></article>
    <form><p>{SHORT}</p><label>Mail</label></form><footer><div>{LONG}</div></footer></body></html>""",
    f"""<html><body><ul class="breadcrumb"><li><a href="/">Home</a></li></ul><div data-main><h1 data-main>Notes</h1><p data-main>{LONG}</p><p data-main>{LONG}</p><p data-main>{SHORT}</p></div>
    <div class="promo"><p>{SHORT}</p></div><div class="reviews"><div><p>{LONG}</p></div></div><div class="footer">{SHORT}</div></body></html>""",
    f"""<html><body><div data-main><h1 data-main>A note</h1><p data-main>{LONG}</p></div></body></html>""",
    f"""<html><body><div data-main><h1 data-main>A note</h1><p data-main>{SHORT}</p></div></body></html>""",
    f"""<html><body><h1 data-main>A note</h1><p data-main>{SHORT}</p><p data-main>{SHORT}</p></body></html>""",
    f"""<p data-main>{LONG}</p>""",
    f"""<p data-main>{SHORT}</p>""",
    f"""<div data-main><p data-main>{SHORT}</p><p data-main>{LONG}</p></div>""",
    f"""<p data-main>{SHORT}</p><p data-main>{LONG}</p><p data-main>{SHORT}</p>""",
    f"""<html><body data-main>{SHORT}</body></html>""",
    f"""<html><body><div><a href="/">Home</a> <a href="/about">About us</a></div><div data-main><h1 data-main>Mill</h1><p data-main>{SHORT}</p></div>
    <div><a href="/x">Terms</a></div></body></html>""",
    f"""<html><body><ul><li><a href="/">Home</a></li><li><a href="/news">News of today</a></li></ul><h1 data-main>Mill</h1><p data-main>{LONG}</p>
    <ul data-main><li data-main>Flour</li><li data-main>Bread</li></ul><table><tr><td><a href="/y">Next page</a></td></tr></table></body></html>""",
    f"""<html><body data-main>{LONG}<p data-main>{SHORT}</p></body></html>""",
    f"""<html><body><main data-main><p data-main>{SHORT}</p></main></body></html>""",
    f"""<html><body><nav><a href="/">Home</a></nav><div data-main><p data-main>{SHORT}</p></div><footer><p>{SHORT}</p></footer></body></html>""",
    f"""<html><body><nav><a href="/">Home</a></nav><p data-main>{LONG}</p><p data-main>{SHORT}</p><footer><p>{SHORT}</p></footer></body></html>""",
]
