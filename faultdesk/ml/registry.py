"""A registry of versioned classifiers on shared storage."""

from functools import partial

from pyspark.sql import SparkSession

from faultdesk.ml.forest import Classifier
from faultdesk.sources.files import Folder

_VERSION_KEY = "version"


class ModelRegistry:
    """Stores one subfolder per model version. Versions are published atomically and immutable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        """Return the saved versions in ascending order, excluding incomplete saves."""
        return self._folder.numbers(_VERSION_KEY)

    def latest(self) -> int:
        """Return the latest version number."""
        versions = self.versions()
        if not versions:
            raise LookupError(f"No model has been saved in {self._folder.path}")
        return versions[-1]

    def save(self, classifier: Classifier) -> int:
        """Save the classifier as the next version, starting at 1, and return its number."""
        return self._folder.publish_next(
            _VERSION_KEY, partial(classifier.save, self._spark)
        )

    def load(self, version: int | None = None) -> Classifier:
        """Load the given version, or the latest by default."""
        resolved_version = self.latest() if version is None else version
        if resolved_version not in self.versions():
            raise LookupError(f"{self._folder.path} has no version {resolved_version}")
        return Classifier.load(
            self._spark, f"{self._folder.path}/{_VERSION_KEY}={resolved_version}"
        )
