"""DuckDB SQL equivalent of the only plan in `plans.training` that does not use a random forest."""

from airshed.plans.shared_sql import FEATURES

FEATURE_VECTORS = f"""
SELECT file_id, air_pos, time_epoch::DOUBLE AS time_epoch, [{FEATURES}]::DOUBLE[] AS features FROM observations
"""
