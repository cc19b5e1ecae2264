"""Every label keeps its share of images in the validation part."""

import random
from collections import Counter

from tagset.operators import splitting


def _worst_error(rows):
    images, chosen = Counter(), Counter()
    for row in rows:
        for label in {"all", *row.tags.split(",")}:
            images[label] += 1
            chosen[label] += row.part == "validation"
    return max(abs(chosen[x] - images[x] / 10) / max(5, images[x] / 50) for x in images)


def _manifest(spark, size):
    draw = random.Random(3)
    # Frequent and rare labels, some always together, and one on every image.
    tags = lambda: ["t0", *(f"t{int(draw.paretovariate(0.6))}" for _ in range(draw.randint(0, 12)))]
    rows = [(str(n), ",".join(tags() + ["a", "b"] * (n % 37 == 0)), f"u{n}") for n in range(size)]
    return spark.createDataFrame(rows, "item_id string, tags string, url string")


def test_labels_keep_their_share(spark, monkeypatch):
    manifest = _manifest(spark, 4000)
    whole = splitting.with_parts(manifest).collect()
    assert _worst_error(whole) <= 1
    assert sorted(map(tuple, manifest.collect())) == sorted(tuple(row)[:3] for row in whole)
    again = splitting.with_parts(manifest.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, whole))
    monkeypatch.setattr(splitting, "BLOCK", 1000)
    assert _worst_error(splitting.with_parts(manifest).collect()) <= 1


def test_split_of_an_empty_manifest(spark):
    assert splitting.with_parts(_manifest(spark, 1).limit(0)).collect() == []


def test_manifest_is_computed_once(spark):
    from tagset.session import checkpointed

    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    manifest = _manifest(spark, 1).limit(200)
    manifest = manifest.mapInPandas(counted, manifest.schema)
    checkpointed(manifest)
    once = computed.value
    splitting.with_parts(manifest).collect()
    assert computed.value == 2 * once


def test_images_judged_together_are_chosen_as_one_by_one():
    import numpy as np

    random = np.random.default_rng(5)
    labels = [np.append(0, 1 + random.choice(60, random.integers(1, 9), replace=False)) for _ in range(900)]
    wanted = np.bincount(np.concatenate(labels), minlength=61) // 10
    weights = 1 / (5 + random.random(61))
    taken, error, w = np.zeros(900, bool), -wanted.astype(float), weights
    for _ in range(splitting._PASSES):
        before = taken.copy()
        for image, own in enumerate(labels):
            step = -1 if taken[image] else 1
            if w[own] @ (2 * step * error[own] + 1) < -1e-12:
                error[own] += step
                taken[image] = not taken[image]
        if not error.any():
            break
        if (before == taken).all():
            w = w * (1 + np.abs(error))
    assert (splitting._chosen(labels, wanted, weights) == taken).all()
