"""DataFrame transformations for the ingestion pipeline, and the skew-resistant primitives they are built on."""
