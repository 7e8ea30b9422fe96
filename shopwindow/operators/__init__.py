"""DataFrame -> DataFrame building blocks; each works on batch and, where it
makes sense, streaming input alike."""
