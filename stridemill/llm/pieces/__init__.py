"""SentencePiece encoding and decoding, with large documents encoded in parallel by a max-plus scan.

Encoding is a best-path problem in the lattice of all pieces that occur in a text. A path's weight
is the sum of its pieces' scores. In a BPE model, a transition between two pieces that the merges
would not leave adjacent has weight minus infinity, so exactly one path is finite: the BPE encoding
(Berglund and van der Merwe, 2023). Both unigram and BPE models can therefore use the max-plus
semiring, where each chunk of text reduces to a small transfer matrix and the product is associative.
"""

from stridemill.llm.pieces.codec import decode_pieces, encode_pieces

__all__ = ["decode_pieces", "encode_pieces"]
