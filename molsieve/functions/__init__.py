"""Column -> Column functions over SMILES text: tokens, descriptors and attachment points."""
