"""Synthetic labelled pages in common layouts, so an extractor generalizes beyond one site's markup.

Pages are assembled from the hand-labelled templates below and filled with random words. The
placeholders are S for a short phrase, P for a paragraph and L for a link. N is a class or id name
that suggests boilerplate, and `N:menu` one that suggests a menu. Wrappers get such names at random,
as they do on real sites, so that no name alone reveals a block's label.
"""

import random
import re
from collections.abc import Iterator, Sequence

from forgepulse.llm.dom_blocks import REGION_WORDS, parse_leaf_blocks

ARTICLE_PARTS = (
    *["<p>P</p>"] * 6,
    "<p>S.</p>",
    "<p>P L P</p>",
    "<p>L</p>",
    "<h2>S</h2>",
    "<h3>S</h3>",
    "<div>P</div>",
    "<div><div><div>P</div></div></div>",
    "<div class='row'><div class='col text'><p>P</p></div></div>",
    "<ul><li>S</li><li>P</li><li>S L</li></ul>",
    "<ol><li>S</li><li>S</li></ol>",
    "<blockquote><p>P</p></blockquote>",
    "<section><h2>S</h2><p>P</p></section>",
    *[
        f"<section id='{name}'><h2>{name}</h2><p>P</p><p>P</p></section>"
        for name in ("introduction", "results", "discussion")
    ],
    "<section id='discussion'><p>P</p></section>",
    "<pre>S</pre>",
    "<figure><figcaption>S</figcaption></figure>",
    "<table><tr><th>S</th><td>S</td><td>P</td></tr></table>",
)
TITLES = ("<h1>S</h1>", "<h1>S</h1>", "<header><h1>S</h1></header>", "<h2>S</h2>", "")
CONTAINERS = (
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    "<article><div><div class='body'>{}</div></div></article>",
    "<div class='N:main'>{}</div>",
    "<div id='N:main'>{}</div>",
    "<article class='N:main N-open'>{}</article>",
    "<div>{}</div>",
    "<table><tr><td>{}</td></tr></table>",
    "{}",
)
WRAPPERS = (
    *["{}"] * 4,
    "<div class='page'>{}</div>",
    "<div class='N-wrap'>{}</div>",
    "<div class='N:main-N'>{}</div>",
    "<div id='N'><div class='inner'>{}</div></div>",
    "<section class='N N'>{}</section>",
    "<form>{}</form>",
)

# Boilerplate at the end of the container, identifiable only by its heading.
TRAILING_BOILERPLATE = (
    "<h2>3 Comments</h2><p>P</p><p>P</p><p>P</p>",
    "<h3>Comments</h3><div><p>S</p><p>P</p></div><div><p>S</p><p>P</p></div>",
    "<section><h2>Reader comments (2)</h2><ul><li>P</li><li>P</li></ul></section>",
    "<h2>12 Responses</h2><div><p>P</p></div><div><p>P</p></div>",
    "<h3>1 Comment</h3><p>P</p><h3>Leave a reply</h3><p>P</p>",
    "<h2>Related posts</h2><p>L</p><p>L</p>",
)

# Boilerplate that can also appear inside the container, within or after the article.
INLINE_BOILERPLATE = (
    "<div class='ad'>P</div>",
    "<div class='ad'><p>P</p></div>",
    *[
        "<div class='N'>P</div>",
        "<div id='N'><p>P</p></div>",
        "<div class='N-box'>S</div>",
    ]
    * 2,
    "<section class='N'><h3>S</h3><p>P</p><p>P</p></section>",
    "<p class='sponsored'>S L</p>",
    "<div class='notice'><p>P</p></div>",
    "<p class='cookie'>P</p>",
    "<aside><h3>S</h3><p>P</p><p>P</p></aside>",
    "<div class='related'><h2>S</h2><ul><li>L</li><li>L</li></ul></div>",
    "<form><h2>S</h2><p>P</p><label>S</label></form>",
    "<nav>L L</nav>",
    "<div class='menu'><p>S</p></div>",
    "<footer><p>P</p></footer>",
    "<section id='comments'><h2>S</h2><div><p>P</p><p>P</p></div><div><p>P</p></div></section>",
    "<ol class='comments'><li><article><header>S</header><p>P</p><p>P</p></article></li></ol>",
    "<div class='comment'><div class='content'>P</div></div>",
    "<div id='N:comments'><article><p>P</p></article><article><p>P</p></article></div>",
    "<div class='discussion'><div><p>P</p></div><div><p>P</p></div></div>",
)

# Boilerplate that only appears outside the container.
PAGE_BOILERPLATE = (
    "<header><h1>S</h1><p>S</p></header>",
    "<div id='header'><h1>L</h1><p>P</p></div>",
    "<nav><ul><li>L</li><li>L</li><li>S</li></ul></nav>",
    "<div class='sidebar'><article><h2>L</h2><p>P</p></article></div>",
    "<footer>&copy; P</footer>",
    "<ul><li>L</li><li>L</li><li>L</li></ul>",
    "<div>L | L | L</div>",
    "<table><tr><td>L</td><td>L L</td></tr></table>",
    "<div><h3>S</h3><p>L</p><p>L</p></div>",
    "<div>S</div>",
    "<div>&copy; S</div>",
    "<p>&copy; S. L</p>",
)


def generate_starter_pages(
    count: int, seed: int = 0, wrappers: Sequence[str] = WRAPPERS
) -> Iterator[tuple[str, str]]:
    """Yield `count` synthetic pages as (HTML, main text) pairs."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(5000)
    ]

    def sample_words(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=rng.randint(min_words, max_words)))

    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[1]:
            case "S":
                return sample_words(2, 7)
            case "P":
                return sample_words(8, rng.choice([20, 90])) + "."
            case "L":
                return f"<a href='/'>{sample_words(2, 4)}</a>"
        region = placeholder[2] or rng.choice(
            [name for name in REGION_WORDS if name != "main"]
        )
        return rng.choice(REGION_WORDS[region].split())

    def render(
        templates: Sequence[str], min_count: int = 1, max_count: int = 1
    ) -> list[str]:
        sampled = rng.choices(templates, k=rng.randint(min_count, max_count))
        return [
            re.sub(r"\b([SPLN])\b(?::(\w+))?", fill_placeholder, template)
            for template in sampled
        ]

    def add_boilerplate(html: str, limit: int) -> str:
        before, after = (
            "".join(render(PAGE_BOILERPLATE * 2 + INLINE_BOILERPLATE, 0, limit))
            for _ in range(2)
        )
        return before + html + after

    for _ in range(count):
        (container,), (wrapper,) = render(CONTAINERS), render(wrappers)
        is_plain_article = wrapper == "{}" and container.startswith(
            ("<article>", "<main>")
        )
        parts = render(TITLES if is_plain_article else TITLES[:3]) + render(
            ARTICLE_PARTS, 1, 9
        )
        main_text = "\n".join(block.text for block in parse_leaf_blocks("".join(parts)))
        for boilerplate in render(INLINE_BOILERPLATE, 0, 2):
            parts.insert(rng.randint(0, len(parts)), boilerplate)
        article = container.format(
            "".join(parts + render(TRAILING_BOILERPLATE, 0, rng.randint(0, 1)))
        )
        yield add_boilerplate(wrapper.format(add_boilerplate(article, 1)), 2), main_text
