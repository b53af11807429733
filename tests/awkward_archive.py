"""A small test archive of edge cases. All text and corrupt files are synthetic.

Recording 1 is long enough to span multiple buckets, and its rows cluster around the bucket boundaries.
"""

import math
from random import Random

import numpy as np
from tests.builders import (
    LANGUAGES,
    at,
    make_tone_bursts,
    make_riff_chunk,
    make_eaf_xml,
    make_embedding,
    make_wav_bytes,
)

WORDS = [
    "ba",
    "Ba",
    "ko",
    "ko,",
    "mi",
    "it's",
    "zu",
    "é",
    "e\u0301",
    "😀",
    "a|b",
    "x\xa0y",
    "<unk>",
    "</s>",
    "“do”",
]
EDGE_CASE_SENTENCES = [
    None,
    "",
    " ",
    "NA",
    "?!",
    '"ba',
    "ba  ko ",
    "ba\tko\nmi\r",
    "\x0bmi\x0czu",
    "�",
]


def _random_sentence(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_SENTENCES)
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 6)))


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _make_recordings() -> list[tuple]:
    np_rng = np.random.default_rng(0)
    speech = make_tone_bursts(1.23, 16000, [(0.1, 0.4), (0.9, 2)])
    files = {
        "a/long.wav": make_wav_bytes(speech, extra=make_riff_chunk(b"LIST", b"odd")),
        "a/twin.wav": make_wav_bytes(
            np_rng.uniform(-0.9, 0.9, (13000, 2)), 11025, bits=24
        ),
        "a/twin.WAV": make_wav_bytes(np_rng.uniform(-0.5, 0.5, 30000), 22050)
        + make_riff_chunk(b"LIST", b"cut off")[:-3],
        "a/x.d/master": make_wav_bytes(np.zeros(700), 8000),
        "a/.wav": make_wav_bytes(np.zeros(0)),
        'b/side.b (café & "co") 5%+.wav': make_wav_bytes(speech)[:-1],
        "../outside.wav": make_wav_bytes(speech, tag=3, bits=32),
        "/_top//c:d": b"",
        "b/silent.wav": None,
        "b/eight.wav": make_wav_bytes(speech, bits=8),
    }
    return [
        (rec_id, path, [None, "north", "south"][rec_id % 3], at(0), audio)
        for rec_id, (path, audio) in enumerate(files.items(), start=1)
    ]


def _make_saves() -> list[tuple]:
    edge_case_xml = make_eaf_xml(
        {
            "_vad": [
                (0, 10, ""),
                (0, 10, ""),
                (5, 5, ""),
                (-4, 9, ""),
                (None, 7, ""),
                ("1.5", 7, ""),
            ],
            "notes": [(3, 40, ' 007 <&> "é"\n😀 '), (41, 50, "null"), (51, 60, " ")],
            "unplaced": [(9, 2, "reversed")],
            "empty": [],
        },
        more_slots='<TIME_SLOT TIME_SLOT_ID="s0" TIME_VALUE="999"/><TIME_SLOT TIME_VALUE="1"/>',
        more_tiers=(
            '<TIER TIER_ID="gloss" PARENT_REF="notes"/><TIER/><TIER TIER_ID="bare">'
            '<ANNOTATION><ALIGNABLE_ANNOTATION TIME_SLOT_REF1="s0" TIME_SLOT_REF2="s1"/></ANNOTATION>'
            '<ANNOTATION><ALIGNABLE_ANNOTATION TIME_SLOT_REF2="gone"/></ANNOTATION></TIER>'
        ),
    )
    simple_xml = make_eaf_xml({"_sli": [(1, 2, "qaa")], "older": [(1, 2, "gone")]})
    saves = [
        ("a/long.eaf", 1, simple_xml),
        ("a/long.eaf", 2, simple_xml),
        ("a/long.eaf", 2, edge_case_xml),
        ("a/long.eaf", 0, simple_xml),
        ("a/long.eaf", 3, edge_case_xml[:-5]),
        ("a/long.eaf", 4, edge_case_xml + "<trailing/>"),
        ("a/twin.eaf", 1, simple_xml),
        ("a/twin.eaf", 2, "<PREFERENCES/>"),
        ("a/x.d/master.eaf", 1, simple_xml),
        ("a/x.d/master.eaf", 2, make_eaf_xml({})),
        ("a/.wav.eaf", 1, None),
        ("a/.wav.eaf", 2, ""),
        ("a/.wav.eaf", 3, " "),
        ("nowhere.eaf", 1, simple_xml),
    ]
    rows = [
        (save_id, path, at(minute), text)
        for save_id, (path, minute, text) in enumerate(saves, start=1)
    ]
    return rows + rows[2:5]


def _make_clips(rng: Random) -> list[tuple]:
    np_rng = np.random.default_rng(2)
    paths = [f"clips/{rng.choices(LANGUAGES, [4, 1, 2])[0]}/{i}.wav" for i in range(90)]
    clips = [(path, make_embedding(path.split("/")[1], np_rng)) for path in paths]
    invalid_paths = [
        "clips/a.wav",
        "clips//a.wav",
        "clips/eng/",
        "x/eng/a.wav",
        "clips/eng/b/a.wav",
        "/clips/eng/a.wav",
    ]
    clips += [
        (path, clips[0][1])
        for path in [
            *invalid_paths,
            "clips/eng/.a.wav",
            "clips/eng/a.WAV",
            "clips/eng/é.b.wav",
        ]
    ]
    invalid_embeddings = [None, [], [0.0] * 257, [math.nan] * 256, [None] * 256]
    clips += [
        (f"clips/qaa/bad-{i}.wav", embedding)
        for i, embedding in enumerate(invalid_embeddings)
    ]
    sample_rates = [16000] * 6 + [44100, 8000, 0, -1, None]
    lengths = [16000] * 4 + [441, 30001, 77, 0, None]
    return [
        (clip_id, path, rng.choice(sample_rates), rng.choice(lengths), embedding)
        for clip_id, (path, embedding) in enumerate(
            [*clips, *((f"{i}.wav", None) for i in range(40))], -5
        )
    ]


def _make_transcripts(rng: Random) -> list[tuple]:
    row_counts = {
        "sets/train.tsv": 130,
        "sets/test.tsv": 60,
        "sets/fold-1.tsv": 12,
        "../_odd: set+%.tsv": 3,
    }
    paths = [None, "", "unknown.wav", *(f"{i}.wav" for i in range(39))]
    lines = [
        (name, rng.choice(paths), _random_sentence(rng))
        for name, n in row_counts.items()
        for _ in range(n)
    ]
    lines.append(("sets/fold-1.tsv", "39.wav", " ".join(f"w{i}" for i in range(140))))
    lines += [
        ("sets/blank.tsv", "1.wav", " "),
        ("sets/blank.tsv", None, None),
        ("sets/blank.tsv", None, " "),
    ]
    lines += [
        ("sets/header.tsv", "path", "sentence"),
        ("sets/header.tsv", "#1.wav", "\x00ba\\"),
    ]
    return [(3 * i, *line) for i, line in enumerate(lines)]


RUNS = [
    (1, "models/full", False, "sets/train.tsv", "sets/test.tsv", None),
    (2, "stock", False, None, "sets/test.tsv", None),
    (3, "stock", True, None, "sets/fold-1.tsv", None),
    (4, "models/lm", True, "sets/train.tsv", "sets/fold-1.tsv", None),
    *(
        (run_id, "models/plain", False, "sets/train.tsv", "sets/fold-1.tsv", None)
        for run_id in range(5, 11)
    ),
    (11, "models/lost", False, "sets/none.tsv", "sets/none.tsv", None),
    (12, "models/lost", True, "sets/none.tsv", "sets/none.tsv", None),
    (13, "models/blank", False, "sets/blank.tsv", "sets/blank.tsv", None),
    (14, "models/blank", False, "sets/blank.tsv", "sets/blank.tsv", 10),
    *(
        (
            run_id,
            f"trial-{run_id % 2}",
            False,
            "sets/train.tsv",
            "sets/test.tsv",
            run_id // 4,
        )
        for run_id in range(20, 34)
    ),
]


def _make_hypotheses(rng: Random, transcripts: list[tuple]) -> list[tuple]:
    def add_errors(sentence: str | None) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_SENTENCES)
        hyp_words = [
            rng.choice([word] * 6 + [word.upper(), "", "mi", f"{word} ko"])
            for word in (sentence or "").split(" ")
        ]
        return " ".join(hyp_words)

    hypotheses = [(77, "1.wav", "ba", None, at(0)), (1, "stray.wav", "ba", [], at(0))]
    for run_id, *_, test_tsv, _ in RUNS:
        for _, tsv_path, wav_path, sentence in transcripts:
            for _ in range(
                rng.choice([0, 1, 1, 1, 2])
                if tsv_path == test_tsv and wav_path is not None
                else 0
            ):
                scores = rng.choices(
                    [-1.0, -1.0, -2.5, -9.0, None, math.nan, -math.inf],
                    k=rng.randint(0, 4),
                )
                nbest = (
                    [None, *((add_errors(sentence), score) for score in scores)]
                    if run_id in (1, 4, 13)
                    else None
                )
                hypotheses.append(
                    (
                        run_id,
                        wav_path,
                        add_errors(sentence),
                        nbest,
                        at(rng.randint(0, 2)),
                    )
                )
    return _add_duplicates(
        rng, [(hyp_id, *hypothesis) for hyp_id, hypothesis in enumerate(hypotheses)]
    )


def _make_lm_lines(rng: Random) -> list[tuple]:
    malformed_lines = [
        "-0.5",
        "n/a\tba",
        "-1\tba  ko",
        "-1\t ba",
        "-1\tzu\t",
        "1e999\tzu",
        "-1d\tzu",
        "-1\tzu\t0\t0",
        "-1\t",
    ]
    files = {
        "lm/a.txt": [_random_sentence(rng) for _ in range(60)],
        "lm/b.txt": ["ba ko"] * 5 + ["<s> </s>", "<s>ba"],
        "lm/notes.md": ["not part of the corpus"],
        "lm/main.arpa": [
            *[
                "\\data\\",
                "ngram 1=5",
                "ngram 2=4",
                "ngram 2=9",
                "",
                None,
                "\\1-grams:",
            ],
            *[
                "-99\t<s>\t-0.25",
                "-1.5\t</s>",
                "-3\t<unk>\t-.5",
                "-5e-1\tba\t-0.125",
                "-1.\tko",
                "-7\tko\t-7",
            ],
            *[
                "\\2-grams:",
                "-0.1\t<s> ba",
                "-0.2\tba <unk>",
                "-0.3\tko </s>",
                "-0.4\tmi ko",
                "-1\tba ko mi",
            ],
            *malformed_lines,
        ],
        "lm/no end.arpa": [
            "ngram 1=1",
            "ngram 1=1 ",
            "ngram 11=1",
            None,
            "-1\t<s> ba",
            "-99\t<s>",
            "ngram 1=1",
            "0\t<s>",
        ],
        "lm/no-start.arpa": ["\\data\\", "ngram 1=1", "-1\tba", "\\end\\"],
    }
    return [
        (path, 1 + 20_000 * i, line)
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _make_few_shot_scores(rng: Random) -> list[tuple]:
    rows = [
        (
            "skewed",
            i,
            k,
            (
                round(rng.betavariate(8, 2), 3)
                if rng.random() < 0.9
                else rng.choice([None, math.nan])
            ),
        )
        for i in range(120)
        for k in (1, 5, 7, 50, -1)
        if rng.random() < 0.95
    ]
    rows += [
        ("flat", i, k, 0.1 * k if k > 0 else 0.7) for i in range(7) for k in (1, -1)
    ]
    rows += [("single", 0, 10, 0.5), ("pair", 0, 25, 0.25), ("pair", 1, 25, 0.75)]
    return _add_duplicates(rng, rows)
