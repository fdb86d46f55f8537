"""Audio feature analysis of the catalogue: nearest neighbours, k-means clustering and PCA.

Each track is counted once, using the measures of its latest entry, standardised across all tracks.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chartstats.operators.entries import latest_track_measures
from chartstats.operators.kmeans import assign_clusters, kmeans
from chartstats.operators.moments import Moments, standardise
from chartstats.operators.neighbours import nearest_neighbours
from chartstats.schema import MEASURES
from chartstats.sources.models import load_model, save_model
from chartstats.sources.tables import read_table
from chartstats.workspace import checkpoint, create_local_df, resolve_output_dir

_CLUSTER_MODEL = "sound_cluster_model"


def similar_tracks(
    spark: SparkSession, data_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Find each track's exact nearest neighbours across the five measures."""
    tracks_df, _ = _load_standardised_tracks(spark, data_dir)
    neighbours_df = nearest_neighbours(tracks_df, "track_id", MEASURES, n_neighbours)
    return neighbours_df.withColumnRenamed("neighbour", "neighbour_id")


def track_sound_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 8,
) -> DataFrame:
    """Fit k-means on the measures and assign each track to a cluster.

    The cluster centres and scaling parameters are saved for ``assign_sound_clusters``.
    """
    tracks_df, moments = _load_standardised_tracks(spark, data_dir)
    clustered_df, centres = kmeans(tracks_df, MEASURES, n_clusters)
    model = {"means": moments.means, "scales": moments.scales, "centres": centres}
    save_model(
        spark, f"{resolve_output_dir(spark, output_dir)}/{_CLUSTER_MODEL}", model
    )
    return clustered_df.select("track_id", "cluster_no", "distance")


def assign_sound_clusters(tracks_df: DataFrame, output_dir: str) -> DataFrame:
    """Add the nearest saved cluster and its distance to new tracks, and drop their measures."""
    model = load_model(tracks_df.sparkSession, f"{output_dir}/{_CLUSTER_MODEL}")
    standardised_df = standardise(tracks_df, model["means"], model["scales"])
    return assign_clusters(standardised_df, MEASURES, model["centres"]).drop(*MEASURES)


def measure_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the measures' correlation matrix. The result is empty if any measure is constant.

    Each component's sign is chosen so that its largest loading by magnitude is positive, with ties
    broken by measure name.
    """
    moments = Moments.of(
        latest_track_measures(read_table(spark, data_dir, "chart_entries"))
    )
    rows = []
    if moments.scales.all():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        name_order = np.argsort(MEASURES)
        for component, i in enumerate(reversed(range(len(MEASURES))), start=1):
            eigenvalue = max(eigenvalues[i], 0.0)
            eigenvector = eigenvectors[:, i]
            largest_idx = name_order[np.abs(eigenvector[name_order]).round(9).argmax()]
            for measure, loading in zip(
                MEASURES, eigenvector * np.sign(eigenvector[largest_idx])
            ):
                rows.append(
                    (
                        component,
                        measure,
                        loading,
                        eigenvalue,
                        eigenvalue / len(MEASURES),
                    )
                )
    return create_local_df(
        spark,
        rows,
        "component INT, measure STRING, loading DOUBLE, eigenvalue DOUBLE, variance_share DOUBLE",
    )


def _load_standardised_tracks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Moments]:
    tracks_df = checkpoint(
        latest_track_measures(read_table(spark, data_dir, "chart_entries"))
    )
    moments = Moments.of(tracks_df)
    return standardise(tracks_df, moments.means, moments.scales), moments
