"""Small decoders that tasks call on the bytes of one office document."""
