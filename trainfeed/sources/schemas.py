"""Input table schemas for the streaming and built-in jobs.

Source data is not clean. Unless noted otherwise, every column is nullable and rows may be late or
duplicated. Label matching is exact, so it is sensitive to case and whitespace.
"""

# Labelled PNG files. The ID is unique and non-null, as in the next two tables.
PHOTOS = "photo_id bigint, content binary, label string"

# Labelled JPEG files.
CAMERA_PHOTOS = "shot_id bigint, content binary, label string"

# Feature vectors of images that are no longer available, with their source collection and split.
FEATURE_VECTORS = """
    sample_id bigint, collection_id bigint, split string, label_index int, features array<float>
"""

# Feature maps before pooling, flattened in height, width, channel (HWC) order.
FEATURE_MAPS = (
    "map_id bigint, height int, width int, channels int, activations array<float>"
)

# New photos and new versions of existing ones. Rows with the same upload_id are duplicates.
PHOTO_UPLOADS = """
    upload_id bigint, photo_id bigint, sent_at timestamp, received_at timestamp,
    label string, content binary
"""

# Frozen backbones, one clean row per layer; see ``PatchNetwork``.
BACKBONE_LAYERS = """
    network string, layer int, kernel int, in_channels int, out_channels int,
    weights array<float>, bias array<float>
"""

# Saved linear classifiers, one clean row per head and class.
CLASSIFIER_HEADS = (
    "head string, class_index int, label string, weights array<double>, bias double"
)

# Hyperparameters of past training runs. The learning rate and batch size are per worker.
TRAINING_RUNS = (
    "run_id bigint, recipe string, base_lr double, workers int, batch_size int"
)

# Metrics logged per worker and batch. Rows matching on the first five columns are duplicates.
STEP_LOG = """
    run_id bigint, epoch int, phase string, shard int, step bigint,
    batch_rows int, mean_loss double, n_correct int, logged_at timestamp
"""

# Trial reports from learning-rate searches. Rows with the same trial_id are duplicates.
TRIALS = """
    trial_id bigint, search_id bigint, lr double, loss double, status string, reported_at timestamp
"""

# Rows from every data file ever written for an album. The log determines which files are active.
ALBUM_ROWS = (
    "row_id bigint, file_id bigint, picture_id bigint, content binary, label string"
)

# The album's transaction log: each commit has a version number and adds or removes files.
ALBUM_LOG = "file_id bigint, version bigint, action string"

SCHEMAS_BY_TABLE = {
    "photos": PHOTOS,
    "camera_photos": CAMERA_PHOTOS,
    "feature_vectors": FEATURE_VECTORS,
    "feature_maps": FEATURE_MAPS,
    "photo_uploads": PHOTO_UPLOADS,
    "backbone_layers": BACKBONE_LAYERS,
    "classifier_heads": CLASSIFIER_HEADS,
    "training_runs": TRAINING_RUNS,
    "step_log": STEP_LOG,
    "trials": TRIALS,
    "album_rows": ALBUM_ROWS,
    "album_log": ALBUM_LOG,
}
