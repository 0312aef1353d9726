"""License notices by a positional index of rare words.

License texts are rows of a table. Each has a phrase that must stand unchanged,
and is entered in the index under the two rarest words of that phrase, with their
places in the text. Rare means that few of the license texts have the word.

Every text is split once. Its indexed words are looked up, and each entry says
where the license text would begin. Where both rare words agree on a beginning,
the phrase is verified and the other words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.tables import literal_table
from geotally.llm.url_rules import LOWER, UPPER

#: ASCII digits and letters, and everything beyond ASCII, after lower-casing.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names of licenses, all of whose words must stand: label and text.
NAMES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Opening sentences of common licenses and their notices: label, text and phrase.
SENTENCES = (
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache", "you may not use this file except in compliance with the license",
     "in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification "
     "are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
     "terms of the gnu general public license", "you can redistribute it and or modify it"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose "
     "with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
     "this software", "hereby granted free of charge"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
)
#: Share of a license text's words that must stand in their places.
LEAST_SHARE = 0.8
RARE_WORDS = 2


def common_licenses(spark: SparkSession) -> DataFrame:
    """Names and opening sentences of common licenses: label, text, phrase, is_name."""
    rows = [(label, text, text, True) for label, text in NAMES] + [(*x, False) for x in SENTENCES]
    return literal_table(spark, rows, ["label", "text", "phrase", "is_name"])


def _words(text: str) -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def rare_word_index(licenses: DataFrame) -> DataFrame:
    """The rarest words of each license's phrase and their places in its text.

    Returns word, place, leads (true for the rarest), needed (entries of this
    license), license (its number), label, is_name, own (its words), phrase and
    phrase_at. A text that lacks its phrase, or has none, gets no entry.
    """
    texts = licenses.select("label", "is_name", _words("text").alias("own"), _words("phrase").alias("phrase"))
    last = F.size("own") - F.size("phrase")
    texts = (texts.where((F.size("phrase") > 0) & (last >= 0)).distinct()
             .withColumn("license", F.xxhash64("label", "is_name", "own", "phrase"))
             .withColumn("phrase_at", F.get(F.filter(
                 F.sequence(F.lit(0), last), lambda i: F.slice("own", i + 1, F.size("phrase")) == F.col("phrase")), 0))
             .where("phrase_at is not null"))
    spread = texts.select(F.explode(F.array_distinct("own")).alias("word")).groupBy("word").count()
    rarest = Window.partitionBy("license").orderBy("count", F.length("word").desc(), "at")
    words = (texts.select("license", F.posexplode("phrase").alias("at", "word"))
             .groupBy("license", "word").agg(F.min("at").alias("at")).join(spread, "word")
             .withColumn("n", F.row_number().over(rarest)).where(F.col("n") <= RARE_WORDS))
    return words.join(texts, "license").select(
        "word", (F.col("phrase_at") + F.col("at")).alias("place"), (F.col("n") == 1).alias("leads"),
        F.least(F.size(F.array_distinct("phrase")), F.lit(RARE_WORDS)).alias("needed"),
        "license", "label", "is_name", "own", "phrase", "phrase_at")


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Find license names and license texts in every text.

    ``licenses`` has label, text, phrase and is_name, by default those of
    :func:`common_licenses`. A name must stand whole; of another text, the phrase
    must stand and LEAST_SHARE of all words. The index is held by every task, so
    the table should not exceed some thousand license texts.

    Returns doc_id, n_words, n_base (places of all names), first_word and
    last_word (the smallest and largest of these places, in words), base_labels
    and labels (of the names, and of all; sorted, with commas) and score, the
    largest share of a license text's words that stand in place. Null and empty
    texts have no words. Repeated rows are scanned each; other columns are not
    read. Without licenses nothing is found.
    """
    index = rare_word_index(common_licenses(documents.sparkSession) if licenses is None else licenses)
    known = index.agg(F.collect_set("word").alias("words"), F.max("place").alias("before"),
                      F.max(F.size("own") - F.col("place")).alias("after")).first()
    before, after = known.before or 0, known.after or 0

    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), _words("text").alias("words"))
    vocabulary = F.array(*map(F.lit, known.words)).cast("array<string>")
    texts = texts.withColumn("rare", F.array_intersect("words", vocabulary))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                      lambda i: F.array_contains("rare", F.get("words", i)))
    # A hit takes along the words around it, as many as any license text can need.
    hits = F.when(F.size("rare") > 0, F.transform(places, lambda i: F.struct(
        i.alias("at"), F.get("words", i).alias("word"), F.greatest(i - before, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(i - before, F.lit(0)) + 1, before + after).alias("around"))))
    hits = texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                        F.explode_outer(hits).alias("hit")).select("row", "doc_id", "n_words", "hit.*")

    begins = F.col("at") - F.col("place")
    inside = F.greatest(begins - F.col("from"), F.lit(0))
    stands = F.slice("around", inside + F.col("phrase_at") + 1, F.size("phrase")) == F.col("phrase")
    same = F.size(F.filter(F.zip_with(F.slice("around", inside + 1, F.size("own")), "own",
                                      lambda a, b: a.eqNullSafe(b)), lambda x: x))
    share = F.when(F.col("leads") & (begins >= 0) & stands, same / F.size("own"))
    document = ["row", "doc_id", "n_words"]
    found = (hits.join(F.broadcast(index), "word", "left")
             .select(*document, "license", "label", "is_name", "needed", begins.cast("long").alias("begins"),
                     share.alias("share"))
             .groupBy(*document, "license", "label", "is_name", "needed", "begins")
             .agg(F.count("license").alias("agreeing"), F.max("share").alias("share"))
             .withColumn("share", F.when(F.col("agreeing") == F.col("needed"), F.col("share"))))

    name = F.col("is_name") & (F.col("share") == 1)
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return found.groupBy(*document).agg(
        F.count_if(name).alias("n_base"),
        F.min(F.when(name, F.col("begins"))).alias("first_word"),
        F.max(F.when(name, F.col("begins"))).alias("last_word"),
        labels(name).alias("base_labels"),
        labels(name | (~F.col("is_name") & (F.col("share") >= LEAST_SHARE))).alias("labels"),
        F.coalesce(F.max(F.when(name | ~F.col("is_name"), F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
