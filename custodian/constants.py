"""Values fixed by the ledger contract and the label tools."""

ZERO_HASH = "0x" + "0" * 64
ZERO_ADDRESS = "0x" + "0" * 40

# Ledger methods, in the contract's own spelling.
DEPLOY = "deploy"
SET_AUTHORIZED = "setAuthorized"
TRANSFER_OWNERSHIP = "transferOwnership"
RENOUNCE_OWNERSHIP = "renounceOwnership"
REGISTER_ITEM = "registerItem"
UPDATE_ITEM = "updateItem"

METHODS = (
    DEPLOY,
    SET_AUTHORIZED,
    TRANSFER_OWNERSHIP,
    RENOUNCE_OWNERSHIP,
    REGISTER_ITEM,
    UPDATE_ITEM,
)
OWNERSHIP_METHODS = (DEPLOY, TRANSFER_OWNERSHIP, RENOUNCE_OWNERSHIP)
WRITE_METHODS = (REGISTER_ITEM, UPDATE_ITEM)

# Status enum of the contract, codes 0 to 6 in order.
STATUS_NAMES = ("None", "Packed", "Dispatched", "InTransit", "Checkpoint", "Delivered", "Received")
MAX_STATUS = len(STATUS_NAMES) - 1
DELIVERED_STATUSES = (5, 6)

# Revert reasons, worded as the contract and its Ownable base report them.
ERR_INVALID_STATUS = "Invalid status"
ERR_NOT_AUTHORIZED = "Not authorized"
ERR_HASH_TAKEN = "Item hash already registered"
ERR_ID_TAKEN = "Item ID already registered"
ERR_NOT_OWNER = "Ownable: caller is not the owner"
ERR_ZERO_OWNER = "Ownable: new owner is the zero address"
ERR_REDEPLOY = "Ledger already deployed"

# Event names and the Keccak-256 digests of their signatures (topics[0]).
EV_UPDATED = "ItemUpdated"
EV_REGISTERED = "ItemRegistered"
EV_OWNERSHIP = "OwnershipTransferred"
TOPIC_UPDATED = "0xd05004b4c23bdd3a6792531397228a5cc3875e85438fedef3874ab4e5fdd5733"
TOPIC_REGISTERED = "0xe30295af07f470261ec03ec5f0a3aa090f7282a6956025644244e339da669eaa"
TOPIC_OWNERSHIP = "0x8be0079c531659141344cd1fd0a4f28419497f9722a3daafe3b4186f6b6457e0"

# Label tool defaults.
DEFAULT_PLACE = "Unknown Location"
DEFAULT_CHAIN_ID = 1337
IPFS_GATEWAY = "https://ipfs.io/ipfs/"
