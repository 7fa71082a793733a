"""Decision forests stored as a node table.

A tree's root is node 1, and node ``n`` has children ``2n`` (left) and ``2n + 1`` (right). A row
goes left if its ``feature`` value is at most ``threshold`` (numeric features) or is in
``left_values`` (categorical features), and right otherwise. Traversal ends at a leaf, where
``feature`` is null. The leaf's ``click_share`` is the tree's prediction.
"""
