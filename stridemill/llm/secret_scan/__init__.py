"""Detect and redact credentials using fixed rules and a character-level classifier for other candidates."""

from stridemill.llm.secret_scan.classifier import SecretClassifier
from stridemill.llm.secret_scan.labelling import labelled_findings
from stridemill.llm.secret_scan.scanning import redact_secrets, with_secrets

__all__ = ["SecretClassifier", "labelled_findings", "redact_secrets", "with_secrets"]
