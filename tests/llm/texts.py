"""Small made-up documents with the odd cases every corpus operator must handle."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    """A-Z lower-cased, every other letter as it is."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def invented_texts(seed: int = 7, n: int = 60) -> dict[int, str | None]:
    """Texts over a small vocabulary, with copies, edited copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    words = ["the", "of", "Año", "été", "don't", "x1", "river,", "stone.", "Über", "and", "中文",
             *("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(300))]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one", 5: "One two three"}
    passage = " ".join(rng.choices(words, k=70))
    while len(texts) < n:
        i = len(texts)
        body = rng.choices(words, k=rng.randint(4, 220))
        if i % 5 == 0:
            body[len(body) // 2:len(body) // 2] = passage.split()
        if i % 4 == 0:
            body = (texts[i - 1] or "").split(" ")
            if i % 8 == 0 and len(body) > 20:
                body[rng.randrange(len(body))] = "edited"
        texts[i] = " ".join(w + ("\n" if k % 17 == 16 else "") for k, w in enumerate(body))
    texts[n] = "ti " * 5000
    return texts


def frame(spark, texts: dict[int, str | None]):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", i, "k") for i, t in texts.items()],
                                 "doc_id long, text string, lang string, id long, key string")
