"""From trees of replies to conversations in a chat template, with built-in functions only."""
