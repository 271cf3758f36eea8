"""Jobs that turn a raw document table into language-model training data.

Every operator is a function from DataFrame to DataFrame with its own module:

- ``languages``: language identification by clustered n-gram centroids.
- ``mixing``: copies per document so that sources meet target shares.
- ``quality``: a calibrated kernel classifier over document statistics.
- ``vectors``: approximate (Hilbert windows) and exact (Voronoi cells) nearest vectors.
- ``lines``: lines repeated across documents are kept only once.
- ``private_data``: emails, IP addresses, card and phone numbers with their positions.
- ``near_duplicates``: documents whose word shingles mostly agree.
- ``token_files``: token ids stored as ORC with run-length encoding and Bloom filters.
- ``packing``: token ids packed into fixed-length training sequences.

``queries`` applies each operator to a folder of tables.  Nothing else in the
library imports this subpackage.
"""
