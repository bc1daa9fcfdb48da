"""Labelled web pages, made up to train the text extractor: layouts with their main text."""

from __future__ import annotations

from itertools import count, cycle, islice

# Sentences and words that fill the layouts; what they say carries no label.
SENTENCES = (
    "The ferry leaves the harbour at six, well before the fog has lifted from the water.",
    "Yes.", "Most of the orchard was replanted after the frost, and by spring the rows were green.",
    "He agreed.", "Nobody expected the bridge to reopen so soon, but the crews had worked all winter.",
    "A short walk leads to the mill.", "Prices rose again, though less than in the year before.",
    "The recipe needs flour, two eggs, a little salt and a good deal of patience from the cook.",
)
WORDS = ("Home", "News", "About us", "Contact", "Travel", "Sport", "Sign in", "Archive", "Help")

# Each {t} is one block of main text and {p} a longer one; {s} is a sentence and {w} a word outside
# of it. The later layouts have no telling element or class around their main text.
LAYOUTS = (
    """<html><head><title>{s}</title></head><body><nav><ul><li><a href="/">{w}</a></li><li>
    <a href="/n">{w}</a></li></ul></nav><div class="ad">{s}</div><article><h1>{t}</h1><p>{p}</p><ul>
    <li>{t}</li><li>{t}</li><li>{t}</li></ul><p><a href="/q">{t}</a></p><p>{p}</p></article>
    <footer>&copy; {w} {s}</footer></body></html>""",
    """<html><head><title>{w}</title></head><body><header><h1>{w}</h1><a href="/">{w}</a></header>
    <div class="menu"><a href="/a">{w}</a> <a href="/b">{w}</a></div><main><article><h1>{t}</h1>
    <p>{p}</p><h2>{t}</h2><p>{p}</p><p><a href="/q">{t}</a></p><ul><li>{t}</li><li>{t}</li></ul>
    </article></main><aside><h3>{w}</h3><p>{s}</p></aside><footer><p>{s}</p></footer></body></html>""",
    """<html><body><div id="header"><p>{s}</p></div><div id="nav"><ul><li><a href="/">{w}</a></li>
    </ul></div><div id="content"><h1>{t}</h1><p>{p}</p><blockquote>{t}</blockquote><p>
    <a href="/q">{t}</a></p><p>{p}</p></div><div id="sidebar"><h3>{w}</h3><ul><li><a href="/x">{s}
    </a></li></ul></div><div id="footer">{s}</div></body></html>""",
    """<html><body><div class="cookie notice"><p>{s}</p><button>{w}</button></div><article><h1>{t}
    </h1><p>{p}</p><pre>{t}</pre><table><tr><td>{t}</td><td>{t}</td></tr></table><p>{p}</p>
    </article><section class="comments"><h2>{w}</h2><div class="comment"><p>{s}</p></div>
    <div class="comment"><p>{s}</p></div></section><form><label>{w}</label><input><p>{s}</p></form>
    </body></html>""",
    """<html><body><div class="banner">{s}</div><div class="post"><h2>{t}</h2><p>{p}</p><p>{p}</p>
    <div class="ad advert promo">{s}</div><ol><li>{t}</li><li>{t}</li></ol><p>{p}</p></div>
    <div class="related"><a href="/r">{s}</a></div><div class="share social"><a href="/s">{w}</a>
    </div><div id="comments"><ul><li><p>{s}</p></li><li><p>{s}</p></li></ul></div></body></html>""",
    """<html><body><nav class="breadcrumb"><a href="/">{w}</a></nav><article class="article body">
    <h1>{t}</h1><p>{p}</p><aside class="ad"><p>{s}</p></aside><figure><figcaption>{t}</figcaption>
    </figure><p>{p}</p><div>{t}</div></article><div class="newsletter subscribe"><form><p>{s}</p>
    </form></div><div role="dialog" class="popup consent notice"><p>{s}</p></div>
    <footer class="site-footer"><ul><li><a href="/i">{w}</a></li></ul><p>{s}</p></footer></body>
    </html>""",
    """<html><body><div class="top banner"><p>{s}</p></div><div class="nav menu"><ul><li>
    <a href="/">{w} </a></li></ul></div><div id="main" class="content"><h1>{t}</h1><p>{p}</p><p>{p}
    </p><div>{t}</div><ul><li>{t}</li></ul></div><div class="sidebar"><h3>{w}</h3><p>{s}</p></div>
    <div class="comments"><h3>{w}</h3><p>{s}</p><p>{s}</p></div><div class="footer"><p>{s}</p></div>
    </body></html>""",
    """<html><body><header class="header"><p>{s}</p></header><div class="cookie consent banner">
    <p>{s}</p> <button>{w}</button></div><div class="post"><h2>{t}</h2><p>{p}</p><ol><li>{t}</li>
    <li>{t}</li></ol><blockquote><p>{p}</p></blockquote><p>{p}</p></div><section id="comments">
    <div class="comment"><p>{s}</p></div><div class="comment"><p>{s}</p></div></section>
    <div class="social share newsletter"><p>{s}</p></div><div class="related sidebar"><ul><li>
    <a href="/r">{s}</a></li></ul></div></body></html>""",
    """<html><body><nav><a href="/">{w}</a> <a href="/n">{w}</a></nav><h1>{t}</h1><p>{p}</p><p>{p}
    </p><p>{p} </p><p><a href="/q">{t}</a></p><h2>{t}</h2><p>{p}</p><ul><li>{t}</li><li>{t}</li>
    </ul><footer><p>{s}</p></footer></body></html>""",
    """<html><body><header><a href="/">{w}</a></header><nav><ul><li><a href="/">{w}</a></li><li>
    <a href="/n">{w} </a></li></ul></nav><section><h1>{t}</h1><p>{p}</p><p>{p}</p><p>{p}</p>
    </section><section><h2>{t}</h2><p>{p}</p><p><a href="/q">{t}</a></p></section><footer><p>{s}</p>
    </footer></body></html>""",
    """<html><body><div class="wrapper"><div class="row"><div class="menu"><ul><li><a href="/">{w}
    </a></li></ul></div></div><div class="row"><div class="col"><h1>{t}</h1><p>{p}</p><ul><li>{t}
    </li><li>{t}</li><li>{t}</li></ul><p><a href="/q">{t}</a></p><p>{p}</p></div>
    <div class="col sidebar"><p>{s}</p><ul><li><a href="/x">{w}</a></li></ul></div></div></div>
    <div class="footer">{s}</div></body></html>""",
    """<html><body><div><div><a href="/">{w}</a> <a href="/n">{w}</a></div><div><div><h1>{t}</h1>
    <div>{p}</div><div>{p}</div><p>{p}</p><ul><li>{t}</li><li>{t}</li></ul><p><a href="/q">{t}</a>
    </p></div></div></div><footer>{s}</footer></body></html>""",
    """<html><body><nav><ul><li><a href="/">{w}</a></li></ul></nav><div class="entry">{p}<ul><li>{t}
    </li><li>{t}</li></ul>{p}</div><div class="share"><a href="/s">{w}</a></div><footer><p>{s}</p>
    </footer></body></html>""",
    """<html><body><table><tr><td><a href="/">{w}</a></td><td><a href="/n">{w}</a></td></tr><tr><td>
    <a href="/a">{w}</a></td><td><h1>{t}</h1><p>{p}</p><p>{p}</p><p>{p}</p></td></tr></table></body>
    </html>""",
    """<html><body><nav><a href="/">{w}</a></nav><section class="page"><div class="inner"><h2>{t}
    </h2><p>{p} </p><dl><dt>{t}</dt><dd>{t}</dd></dl><table><tr><th>{t}</th><td>{t}</td></tr>
    </table><p>{p}</p></div></section><section class="comments"><p>{s}</p></section><form><p>{s}</p>
    </form></body></html>""",
)


def labelled_pages(copies: int = 12) -> list[tuple[str, list[str]]]:
    """``(html, main text blocks)``: every layout ``copies`` times, each with other sentences and
    another number of paragraphs."""
    pages = []
    for number, layout in enumerate(islice(cycle(LAYOUTS), copies * len(LAYOUTS))):
        sentence = cycle(SENTENCES[number % len(SENTENCES):] + SENTENCES[:number % len(SENTENCES)])
        word, serial, blocks = cycle(WORDS[number % len(WORDS):] + WORDS[:number % len(WORDS)]), count(1), []
        parts = layout.replace("<p>{p}</p>", "<p>{p}</p>" * (1 + number % 4)).split("{")
        html = parts[0]
        for part in parts[1:]:
            kind, rest = part[0], part[2:]
            text = next(word) if kind == "w" else next(sentence)
            if kind == "p":
                text = " ".join([text, *islice(sentence, 1 + len(blocks) % 3)])
            if kind in "tp":
                text = f"{next(serial)} {text}"  # told apart from equal sentences elsewhere
                blocks.append(text)
            html += text + rest
        pages.append((html, blocks))
    return pages
