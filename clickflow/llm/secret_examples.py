"""Synthetic labelled findings to bootstrap training when no reviewed findings exist yet.

Fake credentials and similar-looking non-secrets are inserted into passages from the corpus.
Every value is randomly generated; none is or was a real credential.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import sample_by_hash, text_or_empty
from clickflow.llm.secret_candidates import RULES, find_candidates
from clickflow.sources.frames import create_small_dataframe

FINDING_SCHEMA = "kind string, before string, value string, after string, label int"

PASSAGES = 500
PASSAGE_CHARS = 300

# In the templates below, {alphabet:low-high} expands to between low and high random characters and
# {list} to a random list entry. The secret itself is delimited by « and ».
ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + string.digits + "!#$%&*?^~",
    "marks": "!#$%&*?",
}
WORD_LISTS = {
    "secret_name": """
        password passwd pwd pass passphrase db_pass secret secret_key client_secret token auth
        auth_key access_key api-key x-api-key private_key signing_key credentials AccountKey
    """.split(),
    "plain_name": """
        name title author user username email host path file url version date color width type
        status language license note id class format example
    """.split(),
    "is": ["=", " = ", ": ", '="', ' = "', '": "', "='", ": '"],
    "scheme": "https postgres mysql redis amqp mongodb ftp".split(),
    "term": """
        get set user account data file index manager service config request response image content
        default public static report summer winter admin server client value list news
    """.split(),
}
SECRET_TEMPLATES = [
    "«ghp_{alnum:36-36}»",
    "«github_pat_{alnum:22-22}_{alnum:59-59}»",
    "«glpat-{urlsafe:20-20}»",
    "«xoxb-{digits:10-13}-{digits:10-13}-{alnum:24-24}»",
    "«sk_live_{alnum:24-34}»",
    "«sk-{alnum:32-48}»",
    "«AIza{urlsafe:35-35}»",
    "«AKIA{upper:16-16}»",
    "«ASIA{upper:16-16}»",
    "«eyJ{urlsafe:17-40}.eyJ{urlsafe:30-80}.{urlsafe:43-43}»",
    "«{base64:40-64}»",
    "«{alnum:24-48}»",
    "Authorization: Bearer «{urlsafe:20-60}»",
    "Authorization: Basic «{base64:18-42}==»",
    "{scheme}://{word}:«{alnum:8-20}»@{word}.example.com/{word}",
    "{scheme}://{term}:«{word}{digits:2-4}»@{word}.example.org:{digits:4-4}",
    "{secret_name}{is}«{typed:8-24}»",
    "{secret_name}{is}«{alnum:8-40}»",
    "{secret_name}{is}«{base64:20-44}=»",
    "{secret_name}{is}«{hex:12-64}»",
    "{secret_name}{is}«{Word}{digits:1-4}{marks:0-2}»",
    "{secret_name}{is}«{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}»",
]
NON_SECRET_TEMPLATES = [
    "{digits:16-22}",
    "{digits:4-4}-{digits:4-4}-{digits:4-4}-{digits:4-4}",
    "+{digits:1-2}-{digits:3-4}-{digits:3-4}-{digits:4-6}",
    "{word}{word}.{digits:1-5}@{word}{digits:0-1}.example.com",
    "{word}.{word}@mail{digits:0-2}.example.org",
    "https://www.{word}.example.net/{word}/{digits:2-6}/{term}-{word}.html",
    "https://{word}.example.com/{term}?{plain_name}={word}&page={digits:1-3}",
    "/usr/{term}/{word}/{term}_{digits:1-4}.txt",
    "{term}{Term}{Term}{Word}{digits:0-2}",
    "{term}_{word}_{term}_{digits:0-3}",
    "{word}-{word}-{term}-{word}",
    "{word}{word}.{Word}{word}",
    "{word}{word}{Word}",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "{digits:4-4}-{digits:2-2}-{digits:2-2}T{digits:2-2}:{digits:2-2}:{digits:2-2}.{digits:3-3}Z",
    "{term}-{digits:1-2}.{digits:1-2}.{digits:1-3}-linux-x86_64.tar.gz",
    "order INV-{digits:4-4}-{digits:7-10}",
    "commit {hex:16-40}",
    "checksum{is}{hex:16-64}",
    'integrity="sha384-{base64:64-64}"',
    "data:image/png;base64,{base64:40-90}",
    "{plain_name}{is}{word}{word}",
    "{plain_name}{is}{Word}{digits:1-6}",
    "{plain_name}{is}{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "{Word}: {word}{word}",
    "{Word}: {Word}-{digits:1-1}.{digits:1-1}",
    "{secret_name}{is}********",
    "{secret_name}{is}<your-{term}-key>",
    "{secret_name}{is}$({term}_{term})",
    "{scheme}://user:<password>@{word}.example.com",
]
PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")


def generate_synthetic_findings(
    docs: DataFrame, n_examples: int = 5000, seed: int = 0, text_col: str = "text"
) -> DataFrame:
    """Generate findings from ``n_examples`` synthetic strings, labelled 1 for credentials.

    The schema matches the input of `fit_secret_model`, so it can be unioned with reviewed findings.
    Context comes from `PASSAGES` documents sampled by hash, or from a word list if there are none.
    """
    text = text_or_empty(text_col)
    passage = F.make_valid_utf8(F.substring(text, 1, PASSAGE_CHARS))
    hashed_df = docs.select(passage.alias("passage"), F.xxhash64(text).alias("draw"))
    passages = [
        row.passage.split()
        for row in sample_by_hash(hashed_df, hashed_df.draw, PASSAGES).collect()
    ]
    passages = [words for words in passages if words] + [WORD_LISTS["term"]]
    rng = Random(seed)
    findings = [
        finding
        for _ in range(n_examples)
        for finding in _generate_example_findings(rng.choice(passages), rng)
    ]
    return create_small_dataframe(docs.sparkSession, findings, FINDING_SCHEMA)


def fill_template(template: str, words: list[str], rng: Random) -> str:
    """Replace each placeholder in ``template`` with a random value."""

    def fill_placeholder(match: re.Match) -> str:
        name, low, high = match.groups()
        if low:
            return "".join(
                rng.choices(ALPHABETS[name], k=rng.randint(int(low), int(high)))
            )
        entry = rng.choice(WORD_LISTS.get(name.lower(), words))
        return entry.capitalize() if name.istitle() else entry

    return PLACEHOLDER_PATTERN.sub(fill_placeholder, template)


def _generate_example_findings(passage: list[str], rng: Random) -> list[tuple]:
    ascii_words = [
        word.lower() for word in passage if word.isascii() and word.isalpha()
    ]
    template = rng.choice(rng.choice([SECRET_TEMPLATES, NON_SECRET_TEMPLATES]))
    example = fill_template(
        template,
        ascii_words if ascii_words and rng.random() < 0.6 else WORD_LISTS["term"],
        rng,
    )
    insert_idx = rng.randint(0, len(passage))
    before = " ".join(passage[:insert_idx]) + rng.choice("   \n")
    after = rng.choice([" ", " ", "\n", ". ", ", ", '" ', "' "]) + " ".join(
        passage[insert_idx:]
    )
    if rng.random() < 0.1:
        before = before.upper()
        example = example.upper()
        after = after.upper()
    secret_start = example.find("«")
    secret_end = example.find("»") - 1
    example = example.replace("«", "").replace("»", "")

    findings = []
    for kind in RULES:
        for _, start, end, (left, value, right) in find_candidates(example, kind):
            is_secret = 2 * (min(end, secret_end) - max(start, secret_start)) > len(
                value
            )
            findings.append(
                (kind, before[-40:] + left, value, right + after[:40], int(is_secret))
            )
    return findings
