"""URL filter: rules for hosts and paths first, a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and path.
It learns from a small table of labelled URLs, so it also knows the parts of words
in names it has never seen. Everything runs in Spark's own expressions and
``pyspark.ml``; no Python code sees the URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.config import new_run_dir

GRAMS = (3, 4)
FEATURES = 1 << 16
BLOCK_FROM = 0.5
MOST_STEPS = 30
ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for ``host`` and all its subdomains, where the path starts with
    ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


# Made-up names of unwanted and of ordinary sites. Each is labelled in all the URLs
# of FRAMES, so the model learns from names and not from domains, languages or numbers.
UNWANTED_NAMES = """
casino lucky-casino casinoroyal online-casino jackpot slots mega-slots poker-room roulette big-win winner-club
bets sports-bets betting bet-now bookmaker freespins free-spins free-cash free-money free-iphone prize-claim
pills pills-shop diet-pills cheap-meds cheap-viagra cheap-watches cheaprolex viagra replica-bags pharmacy-deals
adult adult-chat adultdating adult-videos xxx hot-xxx xxx-cams porn-tube sexy-girls escorts nude-pics camgirls
ads ads-server popads ad-click banner-ads adtracker click-track tracker pixel-track track-clicks
spam spam-links seo-spam spammy link-farm linkfarm content-farm backlinks
payday-loans quick-loans crypto-doubler get-rich-quick keygen-crack warez torrents-free miracle-cure
""".split()
ORDINARY_NAMES = """
dailynews news world-news travelnotes university cityhall library recipes weather gardening software museum
history forum cyclists bookstore hospital school photography orchestra railway football science theatre
mountain-hut chess mathematics nature carpentry astronomy mother therapists translation education station nation
fashion weatherstation father thursday anthropology health north-shore whales home-renovation leather thesis
earth winter adventure running-track alphabet freedom window-repair pillows farmers-market downtown orchard
tables interior ocean printers statistics observatory monastery sailing village architects bakery volunteers
herbs harbour instruments geology other-voices the-thinker nothing-new tradition motion ration wheel
town-hall heather rethink bath-house threshing sharing anthem ether thread shed handmade sheep whistle
morning-paper evening-class building cooking-pot knitting
""".split()
FRAMES = """
http://{}.example.com/en/12
https://www.{}.example.net/de/407.html
https://m.{}.example.org/fr/9/
http://blog.{}.example.com/es/881?page=2
https://{}.example.org/
https://www.example.net/{}/55
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, from the first :// to the next /, ? or #, with A-Z in lower case, and
    the path, up to the next ? or #. Both are empty without a :// or a URL."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(text, pattern, 1)
    return F.translate(host, _UPPER, _UPPER.lower()), F.regexp_extract(text, pattern, 2)


def _fitting_rule(rules: Sequence[Rule], host: str, path: str) -> Column:
    """The longest rule that fits as struct(rule, verdict), or null. Of equally long
    ones a rule that blocks goes first, then the later one by its text."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == BLOCK, r.text)):
        own = F.col(host) == rule.host
        below = F.endswith(F.col(host), F.lit("." + rule.host))
        found = F.when((own | below) & F.startswith(F.col(path), F.lit(rule.path)), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _features(df: DataFrame, host: str, path: str) -> DataFrame:
    """``df`` with a sparse vector ``_grams``: which character n-grams occur in the
    host and which in the path."""
    parts = {"_h": F.concat(F.lit("."), F.col(host), F.lit(".")), "_p": F.concat(F.col(path), F.lit(" "))}
    grams = []
    for name, text in parts.items():
        df = df.withColumn(name, F.split(text, ""))
        for n in GRAMS:
            df = NGram(n=n, inputCol=name, outputCol=f"{name}{n}").transform(df)
            grams.append(F.transform(f"{name}{n}", lambda gram, name=name: F.concat(F.lit(name), gram)))
    df = df.withColumn("_terms", F.concat(*grams))
    df = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="_grams").transform(df)
    return df.drop("_terms", *parts, *[f"{name}{n}" for name in parts for n in GRAMS])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table of URLs that comes with this module: name, url and blocked."""
    names = [(name, True) for name in UNWANTED_NAMES] + [(name, False) for name in ORDINARY_NAMES]
    rows = [(name, frame.format(name), blocked) for name, blocked in names for frame in FRAMES]
    return spark.createDataFrame(rows, "name string, url string, blocked boolean")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """``labelled`` holds url and blocked, a small table with rows of both kinds; rows
    without one of them are left out."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.dropna(subset=["url", "blocked"]).select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label"))
    regression = LogisticRegression(featuresCol="_grams", labelCol="label", regParam=0.001, standardization=False, maxIter=MOST_STEPS)
    # A fitted model refers to its session, which cannot be sent to tasks once a job has
    # observed metrics; a stored one does not.
    path = new_run_dir(labelled.sparkSession, "url-model")
    regression.fit(_features(rows, "host", "path").coalesce(1)).save(path)
    return LogisticRegressionModel.load(path)


def judge_urls(urls: DataFrame, model: LogisticRegressionModel, rules: Sequence[Rule] = ()) -> DataFrame:
    """``urls`` with host, path, rule, score and verdict in place of columns of
    these names. ``rules`` is a short list; each becomes part of one expression.

    The longest rule that fits decides; without one, a model's score of 0.5 or more
    blocks. A URL that is missing or has no host is allowed, as nothing speaks
    against it. Every row gives one row, repeated ones too."""
    host, path = host_and_path(F.col("url"))
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "score", "verdict")]
    parts = urls.select(F.struct(*kept).alias("_row"), host.alias("host"), path.alias("path"))
    scored = model.transform(_features(parts, "host", "path")).withColumn("fits", _fitting_rule(rules, "host", "path"))
    score = F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1])
    judged = scored.select("_row.*", "host", "path", F.col("fits.rule").alias("rule"), score.alias("score"), F.col("fits.verdict").alias("_said"))
    by_model = F.when(F.col("score") >= BLOCK_FROM, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("_said", by_model)).drop("_said")
