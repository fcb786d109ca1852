"""Single-pass estimates from fixed-size sketches, for when exact results need a costly shuffle."""
