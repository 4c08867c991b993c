"""Jobs that turn raw web documents into training data for language models."""
